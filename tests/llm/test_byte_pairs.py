import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aerocohort.llm import queries
from aerocohort.llm.byte_pairs import BytePairTokenizer
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels.merges import BytePairCoder
from aerocohort.llm.vocabularies import (
    BYTE_RANKS_FILE,
    read_ranks,
    resolve_vocabulary_path,
)
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import EDGE_CASE_ROWS, make_edge_case_strings

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def coder(ranks):
    return BytePairCoder(ranks)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(resolve_vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encoding_matches_tiktoken_on_edge_cases(coder, expected_ids):
    texts = make_edge_case_strings(5000)
    encoded = coder.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert coder.decode(encoded[7:]).to_pylist() == [
        text.encode() for text in texts[7:]
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_encoding_matches_tiktoken_on_arbitrary_text(coder, expected_ids, texts):
    assert coder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_merges_leftmost_pair_on_rank_tie():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    encoded = BytePairCoder(ranks).encode(pa.array(["aaa", "a" * 1001])).to_pylist()
    assert encoded == [[256, 97], [256] * 500 + [97]]


def test_job_hashes_token_ids_and_bytes(spark, tiny_dir, expected_ids):
    actual = {row[0]: row[1:] for row in queries.byte_bpe(spark, tiny_dir).collect()}
    for doc in Corpus(spark, tiny_dir).documents().collect():
        ids = expected_ids(doc.text)
        texts = ",".join(map(str, ids)), doc.text
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert actual[doc.doc_id] == (len(ids), *digests)


def test_edge_case_rows_round_trip(tokenizer, odd_documents, documents, expected_ids):
    rows = tokenizer.decode(tokenizer.encode(odd_documents)).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(row[1] or "") for row in EDGE_CASE_ROWS
    ]
    assert all(
        row.decoded == (row.text or "").encode() and row.score == "mine" for row in rows
    )
    assert tokenizer.decode(tokenizer.encode(documents([]))).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer, expected_ids):
    id_lists = [None, [-1], [10**6], [1, None], [], expected_ids("ok")]
    encoded_df = create_small_df(
        spark, zip(id_lists), "token_ids array<bigint>"
    ).coalesce(1)
    assert [row.decoded for row in tokenizer.decode(encoded_df).collect()] == [
        None
    ] * 4 + [b"", b"ok"]
