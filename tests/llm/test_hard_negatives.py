from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aerocohort.llm.hard_negatives import HardNegativeMiner
from aerocohort.llm.kernels.anchor_trees import AnchorTree, WindowSearch
from tests.llm.embeddings import (
    EDGE_CASE_ROWS,
    make_skewed_rows,
    make_varied_norm_vectors,
    rank_neighbours,
    table,
    get_valid_vectors,
)
from tests.llm.texts import collect_row_counts


def brute_force_triples(rows: list[tuple]) -> Counter:
    vectors = get_valid_vectors([row for row in rows if row[2] is not None])
    triples = Counter()
    for anchor, (_, label) in vectors.items():
        scores = rank_neighbours(anchor, vectors)
        negatives = [(n, score) for n, score in scores if vectors[n][1] != label]
        for positive, pos_score in [
            (n, score) for n, score in scores if vectors[n][1] == label
        ][:5]:
            in_window = [
                (n, score)
                for n, score in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, (negative, score) in enumerate(in_window[:5], 1):
                triples[anchor, positive, rank, negative, pos_score, score] += 1
    return triples


def mine_hard_negatives(spark, rows: list[tuple], **options) -> Counter:
    return collect_row_counts(
        HardNegativeMiner(**options).mine(table(spark, rows), lit(True)), "*"
    )


def test_spanning_tree_connects_nearest_anchors():
    tree = AnchorTree.spanning(np.array([[3.0, 4], [3, 14], [3, 2], [3, 7], [3, 15]]))
    assert tree.children == [[3, 2], [4], [], [1], []]
    assert tree.edges == pytest.approx([5, 7, 2, 3, 1])


def test_clustered_anchors_prune_rows_without_losing_matches():
    rng = np.random.default_rng(0)
    vectors = np.floor(60 * rng.normal(size=(9000, 16)))
    labels = np.arange(9000) % 10
    anchors = vectors[:4].repeat(50, axis=0) + rng.integers(-2, 3, (200, 16))
    min_scores = np.full(200, 24_000)
    max_scores = np.full(200, 30_000)
    search = WindowSearch(anchors, labels[:200], min_scores, max_scores, np.arange(201))
    actual = search.search(vectors, labels, 5)
    expected = []
    for anchor, scores in enumerate(anchors @ vectors.T):
        eligible = (scores >= 24_000) & (scores <= 30_000) & (labels != labels[anchor])
        order = np.argsort(-scores, kind="stable")
        expected += [(anchor, row, scores[row]) for row in order[eligible[order]][:5]]
    assert len(expected) == 1000 and list(zip(*actual)) == expected
    assert search.products < 0.15 * len(anchors) * len(vectors)


def check_search_windows(vectors, labels, max_scores, min_scores) -> float:
    """Verify the first rows' windows against brute force and return the fraction of rows scored."""
    n_anchors, windows_per_anchor = max_scores.shape
    windows = (
        min_scores.ravel(),
        max_scores.ravel(),
        windows_per_anchor * np.arange(n_anchors + 1),
    )
    search = WindowSearch(vectors[:n_anchors], labels[:n_anchors], *windows)
    expected = []
    for window, (min_score, max_score) in enumerate(
        zip(min_scores.flat, max_scores.flat)
    ):
        scores, label = (
            vectors @ vectors[window // windows_per_anchor],
            labels[window // windows_per_anchor],
        )
        eligible = np.flatnonzero(
            (scores >= min_score) & (scores <= max_score) & (labels != label)
        )
        top_rows = eligible[np.argsort(-scores[eligible], kind="stable")][:5]
        expected += [(window, row, scores[row]) for row in top_rows]
    assert expected and list(zip(*search.search(vectors, labels, 5))) == expected
    return search.products / (n_anchors * len(vectors))


def test_prunes_low_norm_vectors_even_with_distant_anchors():
    vectors = make_varied_norm_vectors(20_000)
    labels = np.arange(20_000) % 10
    vectors[:40] = 256 * np.eye(40, 64)
    max_scores = np.sort(vectors[:40] @ vectors.T)[:, -50::10].astype(np.int64)
    min_scores = max_scores * 4 // 5
    meets_norm_bound = 256 * np.linalg.norm(vectors, axis=1) >= min_scores[:, :1]
    candidates = labels != labels[:40, None]
    scored_fraction = check_search_windows(vectors, labels, max_scores, min_scores)
    assert scored_fraction <= (meets_norm_bound & candidates).mean() < candidates.mean()


@pytest.mark.parametrize("seed", range(20))
def test_ties_across_tiles_and_gaps_between_windows(seed, monkeypatch):
    monkeypatch.setattr("aerocohort.llm.kernels.anchor_trees._ROWS_AT_ONCE", 37)
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-4, 5, (300, 3))
    max_scores = rng.integers(-9, 30, (40, 3))
    min_scores = max_scores - rng.integers(0, 6, max_scores.shape)
    assert (
        check_search_windows(vectors, rng.integers(0, 3, 300), max_scores, min_scores)
        < 1
    )


def test_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79, 6: 80}
    rows = [(0, [1 / 256], 0)] + [
        (n, [score / 256], int(n > 1)) for n, score in scores.items()
    ]
    actual = HardNegativeMiner().mine(table(spark, rows), col("vec_id") == 0).collect()
    assert sorted(actual) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
        (0, 1, 3, 6, 100, 80),
    ]


def test_sharded_mining_matches_brute_force_with_ties_and_duplicates(
    spark, count_scratch
):
    rows = make_skewed_rows(300)
    assert mine_hard_negatives(
        spark, rows, block_components=400
    ) == brute_force_triples(rows)
    assert count_scratch() == 1


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [
        (n, [3e6 + (n * 7 % 5) / 256, 3e6 - (n % 3) / 256, n / 256], n % 2)
        for n in range(40)
    ]
    assert mine_hard_negatives(spark, rows) == brute_force_triples(rows)


def test_handles_edge_case_rows(spark):
    assert (
        mine_hard_negatives(spark, EDGE_CASE_ROWS)
        == brute_force_triples(EDGE_CASE_ROWS)
        != Counter()
    )
    assert not mine_hard_negatives(spark, EDGE_CASE_ROWS[:3])
    assert not mine_hard_negatives(spark, [])
