import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels.merge_path import find_diagonal_crossings, find_overlaps
from aerocohort.llm.token_alignment import TokenAligner
from aerocohort.llm.vocabularies import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_vocabulary_path,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_strings,
    prose,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def files():
    return resolve_vocabulary_path(BYTE_TOKENIZER_FILE), resolve_vocabulary_path(
        SENTENCEPIECE_MODEL_FILE
    )


@pytest.fixture(scope="module")
def plainly(files):
    """Return a reference function that aligns both libraries' tokens for a text, byte by byte."""
    a_tokenizer = Tokenizer.from_file(str(files[0]))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=str(files[1]))

    def get_piece_bytes(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        is_byte = b_tokenizer.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple:
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], ""
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = a_encoding.ids
        links = reference_byte_alignment(
            map(len, a_encoding.tokens), (len(get_piece_bytes(n)) for n in b_ids)
        )
        group_tokens = [({}, {}) for _ in range(links[-1][2] + 1)]
        for i, j, group in links:
            group_tokens[group][0][i], group_tokens[group][1][j] = str(a_ids[i]), str(
                b_ids[j]
            )
        groups = ";".join(
            "|".join(",".join(side.values()) for side in sides)
            for sides in group_tokens
        )
        return a_ids, b_ids, links, groups

    return align


def reference_byte_alignment(a_lengths, b_lengths) -> list[tuple[int, int, int]]:
    byte_to_token_maps = (
        [n for n, length in enumerate(lengths) for _ in range(length)]
        for lengths in (a_lengths, b_lengths)
    )
    links = list(dict.fromkeys(zip(*byte_to_token_maps, strict=True)))
    is_group_start = (
        prev[0] != curr[0] and prev[1] != curr[1]
        for prev, curr in zip(links, links[1:])
    )
    return [
        (*link, group)
        for link, group in zip(links, accumulate(is_group_start, initial=0))
    ]


def compute_agreement(alignments: list[tuple]) -> list[tuple[int, int]]:
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j, _ in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 64, 1000])
def test_merge_path_matches_sequential_merge_for_any_chunk_size(steps):
    rng = np.random.default_rng(steps)
    for a_density, b_density in [
        (0.5, 0.5),
        (1, 1),
        (0, 1),
        (1, 0),
        (0.05, 0.9),
        (0, 0),
    ]:
        a_ends, b_ends = (
            np.append(np.flatnonzero(rng.random(199) < density) + 1, 200)
            for density in (a_density, b_density)
        )
        expected = reference_byte_alignment(
            np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        )
        assert list(zip(*find_overlaps(a_ends, b_ends, steps))) == expected
        from_a = np.argsort(np.append(a_ends, b_ends), kind="stable") < len(a_ends)
        diagonals = np.arange(len(a_ends) + len(b_ends) + 1)
        assert find_diagonal_crossings(a_ends, b_ends, diagonals).tolist() == [
            0,
            *from_a.cumsum(),
        ]


def test_edge_case_strings_match_reference_alignment(documents, files, plainly):
    texts = [
        *make_edge_case_strings(1500),
        "a▁b",
        "<s> <unk> <0x41></s>",
        "a\n  b \n",
        " ",
        "a\r\n \r",
    ]
    rows = TokenAligner(*files).align(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.a_ids, row.b_ids, row.links, row.groups) == plainly(text), repr(
            text
        )
        assert row.n_groups == row.groups.count("|")
    assert rows[-5][1:] == ([], [], [], "", b"", 0, 0, 0, 0)


@pytest.mark.parametrize("shared_pairs", [0, 20])
def test_non_broadcast_pairs_fall_back_to_join(documents, files, plainly, shared_pairs):
    texts = [prose(30, seed) for seed in range(20)] + [None, prose(30, 0)]
    aligner = TokenAligner(*files, shared_pairs=shared_pairs)
    aligned_df = aligner.align(documents(texts)).selectExpr(
        "*", "1 AS number", "2 AS n_best"
    )
    rows = aligner.agreement(aligned_df).orderBy("doc_id").collect()
    assert [row[-2:] for row in rows] == compute_agreement(list(map(plainly, texts)))
    assert {row.number for row in rows} == {1}


def test_tied_pairs_are_all_marked_best(documents, files):
    aligner = TokenAligner(*files)
    counts_df = aligner.pair_counts(
        aligner.align(documents(["12", "13", "13", "14", "14"]))
    )
    token_id = SentencePieceProcessor(model_file=str(files[1])).piece_to_id("1")
    token_pairs_df = counts_df.filter(f"b_id = {token_id}")
    assert collect_row_counts(token_pairs_df, "count", "is_best") == {
        (1, False): 1,
        (2, True): 2,
    }


def test_query_matches_reference_alignment(spark, tiny_dir, plainly, count_scratch):
    docs = Corpus(spark, tiny_dir).documents().collect()
    alignments = [plainly(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, len(a_ids), len(b_ids), groups.count("|"), len(links), *scores)
        + (groups and hashlib.sha256(groups.encode()).hexdigest(),)
        for doc, (a_ids, b_ids, links, groups), scores in zip(
            docs, alignments, compute_agreement(alignments)
        )
    ]
    assert collect_row_counts(queries.token_alignment(spark, tiny_dir), "*") == Counter(
        expected
    )
    assert count_scratch() == 1


def test_handles_edge_case_rows(odd_documents, documents, files, plainly):
    aligner = TokenAligner(*files)
    result_df = aligner.agreement(aligner.align(odd_documents, ["groups", "pairs"]))
    alignments = [plainly(row[1]) for row in EDGE_CASE_ROWS]
    expected = zip(EDGE_CASE_ROWS, alignments, compute_agreement(alignments))
    assert collect_row_counts(
        result_df, "doc_id", "groups", "n_best", "count_sum"
    ) == Counter(
        (row[0], alignment[-1], *scores) for row, alignment, scores in expected
    )
    assert aligner.agreement(aligner.align(documents([]))).collect() == []
    no_tokens_df = aligner.agreement(aligner.align(documents([None, ""])))
    assert collect_row_counts(no_tokens_df, "n_groups", "n_best", "count_sum") == {
        (0, 0, 0): 2
    }


def test_rejects_tokenizer_that_alters_text(files):
    with pytest.raises(ValueError, match="no plain byte-level"):
        TokenAligner(resolve_vocabulary_path(WORD_TOKENIZER_FILE), files[1])
