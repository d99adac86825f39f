import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels.suffixes import multikey_quicksort
from aerocohort.llm.repeated_strings import remove_repeated_strings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    OWN_TEXT,
    SHARED_TEXT,
    prose,
    collect_row_counts,
)


def brute_force_substring_dedup(
    texts: list[str], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting all byte n-grams."""
    contents = [text.encode() for text in texts]
    ngrams_by_doc = [
        [content[n : n + length] for n in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for content, ngrams in zip(contents, ngrams_by_doc):
        duplicate_mask = np.zeros(len(content), bool)
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                duplicate_mask[start : start + length] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        results.append(
            (spans, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def count_repeated_passage_words(texts: list[str | None], ngram_size: int) -> list[int]:
    """Count the words in each text that fall within a repeated word n-gram, by brute force."""
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        len(
            {
                n + offset
                for n, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(ngram_size)
            }
        )
        for ngrams in ngrams_by_doc
    ]


def run_substring_dedup(docs, *args) -> list[tuple[list, bytes]]:
    rows = remove_repeated_strings(docs, *args).orderBy("doc_id").collect()
    return [(list(map(tuple, row.spans)), row.kept) for row in rows]


def test_multikey_quicksort_orders_suffixes():
    rng = random.Random(0)
    data = b"".join(rng.choices([b"\x00" * 9, b"\xff", b"abababababab"], k=400))
    order = multikey_quicksort(
        np.frombuffer(data, np.uint8), np.arange(len(data) - 40), 40
    )
    prefixes = [data[start : start + 40] for start in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(len(order)))


@pytest.mark.parametrize("length", [5, 50, 400])
def test_deduplicates_overlapping_excerpts(documents, length):
    """Most excerpts share prefixes, which therefore span many buckets, but differ at their ends."""
    rng = random.Random(length)
    passage = prose(length, 0).replace("a", "ä")
    texts = []
    for seed in range(60):
        start = rng.randrange(length)
        size = int(length * rng.uniform(0.6, 1.0))
        padding = (prose(rng.randrange(length // 5), seed + n) for n in (100, 200))
        texts.append(passage[start : start + size].join(padding))
    texts += [
        "x" * length,
        "y" * (length + 1),
        "ab" * length,
        "\0" * (length - 1),
        "\0" * length,
    ]
    assert run_substring_dedup(
        documents(texts), length, 12 * length + 100
    ) == brute_force_substring_dedup(texts, length)


def test_minimum_duplicate_length_is_inclusive(documents):
    texts = []
    for seed, size in enumerate([399, 400, 401] * 20):
        passage = prose(100, seed)[:size]
        texts += [
            f"{prose(seed, seed + 100)}<{passage}>",
            f"[{passage}]{prose(50, seed + 200)}",
        ]
    actual = run_substring_dedup(documents(texts))
    assert actual == brute_force_substring_dedup(texts, 400)
    assert [spans for spans, _ in actual[1:6:2]] == [[], [(1, 401)], [(1, 402)]]


def test_counts_repeated_short_word_passages_without_duplicate_spans(documents):
    texts = [None, "", " \n", "la " * 53]
    for size in (50, 51, 70):
        words = [f"{size}{index}" for index in range(size)]
        texts += [
            f"before {' '.join(words)} after",
            "\t\n".join(words),
            " ".join(words[10:]),
        ]
    rows = (
        remove_repeated_strings(documents(texts), passage_words=51)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_passage_words for row in rows] == [
        0,
        0,
        0,
        53,
        0,
        0,
        0,
        51,
        51,
        0,
        70,
        70,
        60,
    ]
    assert not any(row.spans for row in rows)


def test_query_matches_brute_force(spark, tiny_dir):
    docs = Corpus(spark, tiny_dir).documents().orderBy("doc_id").collect()
    texts, expected = [doc.text for doc in docs], []
    for doc, (spans, remaining_bytes), num_passage_words in zip(
        docs,
        brute_force_substring_dedup(texts, 400),
        count_repeated_passage_words(texts, 51),
    ):
        num_bytes = len(doc.text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        trailing_fields = (
            num_passage_words,
            bool(spans or num_passage_words),
            remaining_bytes.decode(errors="replace"),
        )
        expected.append(
            (
                doc.doc_id,
                num_bytes,
                num_bytes - len(remaining_bytes),
                len(spans),
                digest,
                *trailing_fields,
            )
        )
    assert (
        sorted(map(tuple, queries.suffix_array_dedup(spark, tiny_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows(odd_documents, documents):
    expected = Counter(
        (
            doc_id,
            len(text or ""),
            b"" if text in (SHARED_TEXT, OWN_TEXT, None) else text.encode(),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    result_df = remove_repeated_strings(odd_documents, passage_words=51)
    assert collect_row_counts(result_df, "doc_id", "n_bytes", "kept") == expected
    ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected_counts = Counter(zip(ids, count_repeated_passage_words(texts, 51)))
    assert collect_row_counts(result_df, "doc_id", "n_passage_words") == expected_counts
    assert remove_repeated_strings(documents([]), passage_words=51).collect() == []
