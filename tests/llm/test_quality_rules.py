import random
import re
from collections import Counter

import numpy as np
import pytest

from aerocohort.llm import queries, sketches
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.quality_rules import METRIC_COLUMNS, QualityRules, measure
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import EDGE_CASE_ROWS, prose, collect_row_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(documents):
    rng = random.Random(0)
    parts = ["a ", "b ", "a b\n", "\n", "\r", "\x0b", "😀", "#|", " ", "\x85", "A "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "a a a", "a a a a"]
    assert list(map(tuple, measure(documents(texts)).collect())) == list(
        map(measures_of, texts)
    )


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2000), np.zeros(500))
    rows = [("all", n % 7, value) for n, value in enumerate(values.tolist())]
    df = create_small_df(spark, rows, "whole string, part int, value double")
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["whole", "part"]), ["whole"]
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimated = sketches.estimate_quantiles(merged_df, ["whole"], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="lower")
    assert estimated[1:] == pytest.approx((2500, *exact), rel=sketches.RELATIVE_ERROR)


def test_outlier_bounds_are_computed_per_group(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return prose(60, seed).replace(" ", "| ")

    rows = [(n, prose(60, n), "en", "books") for n in range(80)]
    rows += [(n, make_symbol_heavy_text(n), "en", "tables") for n in range(80, 92)]
    rows += [(n, make_symbol_heavy_text(n), "xx", f"site {n}") for n in range(92, 104)]
    rows += [
        (200, make_symbol_heavy_text(200), "en", "books"),
        (201, make_symbol_heavy_text(201), "en", "a small source"),
    ]
    rows += [
        (202, make_symbol_heavy_text(202), None, None),
        (203, prose(60, 203), None, "books"),
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    results = QualityRules(min_documents=10).judge(docs).collect()
    rejected = {row.doc_id: row.outliers for row in results if not row.kept}
    assert rejected == {200: ["symbols"], 201: ["symbols"], 202: ["symbols"]}


def test_bounds_for_sparse_metrics_follow_each_groups_tail(spark):
    def make_repetitive_text(seed: int, num_repeated_words: int) -> str:
        return f"{prose(100, seed)} {prose(num_repeated_words, seed)}"

    def make_text_with_symbols(seed: int, num_symbols: int) -> str:
        return prose(100, seed) + "#" * num_symbols

    rows = [
        (n, make_repetitive_text(n, 5 if n < 10 else 0), "en", "songs")
        for n in range(100)
    ]
    rows += [
        (n, make_text_with_symbols(n, 6 if n < 110 else 0), "en", "manuals")
        for n in range(100, 200)
    ]
    rows += [
        (200, make_repetitive_text(200, 12), "en", "songs"),
        (201, make_repetitive_text(201, 12), "en", "manuals"),
    ]
    rows += [
        (202, make_text_with_symbols(202, 15), "en", "songs"),
        (203, make_text_with_symbols(203, 15), "en", "manuals"),
    ]
    low_quality_ids = range(204, 212)
    rows += [
        (n, make_text_with_symbols(n, 50), "en", "manuals") for n in low_quality_ids
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    rejected = (
        QualityRules()
        .judge(docs)
        .filter("NOT kept")
        .select("doc_id", "outliers")
        .collect()
    )
    assert dict(rejected) == {201: ["repeated_words"]} | {
        n: ["symbols"] for n in (202, *low_quality_ids)
    }


def test_duplicate_line_ratio_ignores_line_length(documents):
    texts = [
        "\n".join(prose(60, 10 * n + line) for line in range(10)) for n in range(20)
    ]
    texts.append(texts[0].replace("\n", "\nmore\n"))
    results = QualityRules().judge(documents(texts)).collect()
    assert {row.doc_id: row.outliers for row in results if not row.kept} == {
        20: ["duplicate_lines"]
    }


def test_filtering_matches_exact_quantiles_outside_sketch_error_margin(spark):
    rng, rows = np.random.default_rng(0), []
    for source, median_chars in (("short", 500), ("long", 1500)):
        for num_chars in (
            (median_chars * rng.lognormal(0, 0.5, 300)).astype(int).tolist()
        ):
            text = "x" * num_chars + "".join(f" {n}" for n in range(59))
            rows.append((len(rows), text, "en", source))
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    results = sorted(QualityRules(spread=1.0).judge(docs).collect())
    for group in (results[:300], results[300:]):
        values = np.array([row.word_chars / row.n_words for row in group])
        q1, q3 = np.quantile(values, [0.25, 0.75], method="lower")
        margin = max(q3 - q1, 1.5)
        excess = np.maximum(q1 - margin - values, values - q3 - margin)
        unambiguous = np.abs(excess) > 3 * sketches.RELATIVE_ERROR * q3
        assert unambiguous.mean() > 0.95 and (excess[unambiguous] > 0).sum() > 10
        assert np.array([row.kept for row in group])[unambiguous].tolist() == list(
            excess[unambiguous] < 0
        )


def test_outlier_bounds_are_inclusive(documents):
    texts = [prose(100, n) + "#" * {0: 10, 1: 11}.get(n, 0) for n in range(200)]
    assert collect_row_counts(
        QualityRules().judge(documents(texts)).filter("NOT kept"), "doc_id"
    ) == {(1,): 1}


def test_query_keeps_only_high_quality_documents(spark, data_dir):
    corpus = Corpus(spark, data_dir)
    result_df = queries.quality_rules(spark, data_dir).join(
        corpus.documents(), "doc_id"
    )
    rows = result_df.join(corpus.labels(), "doc_id", "left").collect()
    for row in rows:
        assert row[1:6] == measures_of(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    assert not any(row.kept for row in rows if row.quality == 0 or row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )


def test_handles_edge_case_rows(odd_documents, documents):
    expected = Counter(
        (row[0], *measures_of(row[1]), len(row[1] or "") > 99) for row in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            QualityRules().judge(odd_documents), "doc_id", *METRIC_COLUMNS, "kept"
        )
        == expected
    )
    expected_df = odd_documents.filter("length(text) > 99")
    assert collect_row_counts(
        QualityRules().keep_good(odd_documents), "*"
    ) == collect_row_counts(expected_df, "*")
    assert QualityRules().judge(documents([])).collect() == []
