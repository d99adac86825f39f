import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels.lattice import SegmentedLattice, PieceTrie, UnigramModel
from aerocohort.llm.languages import LanguageIdentifier
from aerocohort.llm.vocabularies import (
    BYTE_RANKS_FILE,
    read_ranks,
    resolve_vocabulary_path,
)
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import SYLLABLES, prose

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ung sch ein keit ver ach".split(),
    "cc": "ко ли мир да ну".split(),
}
PIECES = [bytes([byte]) for byte in range(256)] + [b"ab", b"aba", b"ba", b" a", b"bab"]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, prose(60, n, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, prose(60, 0), None),
        (102, "123", "dd"),
        (None, "ba", "aa"),
    ]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    return LanguageIdentifier.fit(
        docs_df, resolve_vocabulary_path(BYTE_RANKS_FILE), documents_per_language=12
    )


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(0).random(len(PIECES))
    words = [b"ababab", b" abba", b"x"]
    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    weights = np.log(probs)[lattice.pieces]
    totals = [
        sum(math.prod(probs[path]) for path in enumerate_segmentations(word))
        for word in words
    ]
    assert np.exp(lattice.forward(weights)[lattice.last_nodes]) == pytest.approx(totals)
    expected_counts = np.zeros(len(PIECES))
    for word, total in zip(words, totals):
        for path in enumerate_segmentations(word):
            np.add.at(expected_counts, path, math.prod(probs[path]) / total)
    actual_counts = np.bincount(
        lattice.pieces, lattice.edge_shares(weights), len(PIECES)
    )
    assert actual_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("length", [257, 258, 512, 20_000])
def test_segmented_lattice_matches_full_lattice_on_long_words(length, monkeypatch):
    monkeypatch.setattr("aerocohort.llm.kernels.lattice.LATTICE_CELLS", 30_000)
    rng = np.random.default_rng(length)
    trie = PieceTrie(PIECES)
    log_probs = np.log(rng.random((len(PIECES), 2)))
    word = bytes(rng.choice(list(b"ab"), length).tolist())
    full = trie.lattice(pa.array([word]))
    segmented = SegmentedLattice(trie, word)
    log_likelihoods = full.forward(log_probs[full.pieces])[-1]
    assert segmented.log_likelihoods(log_probs) == pytest.approx(
        log_likelihoods, rel=1e-11
    )
    expected_counts = np.bincount(
        full.pieces, full.edge_shares(log_probs[full.pieces, 1]), len(PIECES)
    )
    assert segmented.piece_uses(log_probs[:, 1]) == pytest.approx(expected_counts)


def test_scores_match_reference_forward_pass(identifier, documents):
    piece_ids = {
        piece: n
        for n, piece in enumerate(read_ranks(resolve_vocabulary_path(BYTE_RANKS_FILE)))
    }
    # Use nearly identical language distributions so scores for long texts don't saturate at 1.
    log_probs = identifier.model.log_probabilities
    model = identifier.model._replace(
        log_probabilities=0.999 * log_probs[:, :1] + 0.001 * log_probs
    )
    texts = ["Ba, ver 12 МИР!", "keit", f"ach {'basch' * 300} ли"]
    for text, row in zip(
        texts, LanguageIdentifier(model).identify(documents(texts)).collect()
    ):
        log_joint = model.log_priors.copy()
        for word in (
            f" {token}".encode() for token in re.findall(r"[^\W\d]+", text.lower())
        ):
            forward = [np.zeros(len(log_joint))]
            for end in range(1, len(word) + 1):
                starts = [
                    n for n in range(max(end - 40, 0), end) if word[n:end] in piece_ids
                ]
                path_scores = [
                    forward[n] + model.log_probabilities[piece_ids[word[n:end]]]
                    for n in starts
                ]
                forward.append(np.logaddexp.reduce(path_scores))
            log_joint += forward[-1]
        assert row.lang_pred == model.languages[log_joint.argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )


def test_identifies_language_of_unseen_texts(identifier, documents):
    texts = [prose(5, 500, syllables).upper() for syllables in LANGUAGES.values()]
    mixed_text = prose(300, 1) + " " + prose(3000, 2, LANGUAGES["bb"])
    rows = identifier.identify(documents([*texts, mixed_text, "12 + 3 ́"])).collect()
    assert [row.lang_pred for row in rows] == [*LANGUAGES, "bb", "und"]
    assert identifier.model.languages == [*LANGUAGES]


def test_breaks_ties_by_language_name():
    model = UnigramModel(
        PieceTrie(PIECES), ["aa", "bb"], np.zeros(2), -np.ones((len(PIECES), 2))
    )
    assert model.identify(pa.array(["abab"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_job_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(
        Corpus(spark, data_dir).documents().select("doc_id", "lang").collect()
    )
    rows = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_handles_edge_case_rows(identifier, odd_documents, documents):
    rows = identifier.identify(odd_documents).collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert {row.lang_pred for row in rows[3:8]} == {"aa"}
    assert all(0 <= row.score <= 1 and row.record == "mine" for row in rows)
    assert identifier.identify(documents([])).collect() == []


def test_predicts_undetermined_without_training_data(documents):
    untrained = LanguageIdentifier.fit(
        documents([]), resolve_vocabulary_path(BYTE_RANKS_FILE), iterations=1
    )
    assert untrained.identify(documents(["some words"])).first().lang_pred == "und"
