import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels import counting
from aerocohort.llm.token_counts import read_vocabulary, with_token_counts
from aerocohort.llm.vocabularies import WORD_TOKENIZER_FILE, resolve_vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, make_edge_case_strings, prose


@pytest.fixture(scope="module")
def transducer():
    return counting.Transducer(
        read_vocabulary(resolve_vocabulary_path(WORD_TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def expected_counts():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(WORD_TOKENIZER_FILE)))
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_counts_match_reference_tokenizer_on_edge_case_strings(
    transducer, expected_counts
):
    texts = make_edge_case_strings(5000)
    texts.append("".join(texts))
    assert transducer.count(pa.array(texts)).to_pylist() == expected_counts(texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_counts_match_reference_tokenizer_on_arbitrary_text(
    transducer, expected_counts, texts
):
    assert transducer.count(
        pa.array(texts, pa.string())
    ).to_pylist() == expected_counts(texts)


def test_mid_word_transducer_reset_preserves_counts(
    transducer, expected_counts, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_TRANSITIONS", 10)
    monkeypatch.setattr(counting, "LANES", 3)
    texts = [prose(300, 1), prose(300, 2).replace(" ", "")]
    assert transducer.count(pa.array(texts)).to_pylist() == expected_counts(texts)


def test_prefix_scan_matches_sequential_composition():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (37, 1)), axis=1
    )
    states = np.arange(5)
    for transition, composed in zip(
        transitions, counting.compose_prefixes(transitions.copy())
    ):
        states = transition[states]
        assert (composed == states).all()


def test_query_flags_long_documents(spark, tiny_dir, expected_counts):
    docs = Corpus(spark, tiny_dir).documents().collect()
    counts = expected_counts(doc.text for doc in docs)
    expected = {
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    }
    assert set(map(tuple, queries.token_counts(spark, tiny_dir).collect())) == expected


def test_counts_all_tokens_in_edge_case_rows(odd_documents, documents, expected_counts):
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER_FILE)
    rows = with_token_counts(odd_documents, tokenizer_path).collect()
    assert [row.n_tokens for row in rows] == expected_counts(
        row[1] or "" for row in EDGE_CASE_ROWS
    )
    assert {row.score for row in rows} == {"mine"}
    assert with_token_counts(documents([]), tokenizer_path).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        read_vocabulary(resolve_vocabulary_path("byte_bpe_50k.json"))
