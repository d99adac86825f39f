from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from aerocohort.llm import queries
from aerocohort.llm.corpus import store
from aerocohort.llm.kernels.threshold import _ROWS_AT_ONCE, SortedLists
from aerocohort.llm.vector_search import ThresholdSearch
from aerocohort.llm.vectors import quantise_embeddings
from tests.llm.embeddings import (
    EDGE_CASE_ROWS,
    make_skewed_rows,
    make_varied_norm_vectors,
    rank_neighbours,
    table,
    get_valid_vectors,
)
from tests.llm.texts import collect_row_counts


def brute_force_top_k(rows: list[tuple], k: int) -> Counter:
    vectors = get_valid_vectors(rows)
    return Counter(
        (query_id, rank, *neighbour)
        for query_id in vectors
        for rank, neighbour in enumerate(rank_neighbours(query_id, vectors)[:k], 1)
    )


def run_search(spark, rows: list[tuple], search: ThresholdSearch) -> Counter:
    vectors_df = store(quantise_embeddings(table(spark, rows)))
    return collect_row_counts(search.top(vectors_df, vectors_df), "*")


def test_search_stops_early_once_threshold_is_exceeded():
    rng = np.random.default_rng(0)
    vectors = np.floor(100 * rng.normal(size=(50_000, 3)))
    index = SortedLists(np.arange(len(vectors)), vectors)
    result = index.search(np.arange(20), vectors[:20], 5)
    scores = vectors[:20] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        result.rows.tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.products < 0.2 * scores.size


def test_prunes_low_norm_vectors_in_high_dimensions():
    vectors = make_varied_norm_vectors(20_000)
    index = SortedLists(np.arange(len(vectors)), vectors)
    result = index.search(np.arange(20), vectors[:20], 5)
    scores = vectors[:20] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        result.rows.tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    norms = np.linalg.norm(vectors, axis=1)
    candidate_mask = norms[:20, None] * norms >= result.scores[4::5, None]
    assert index.products <= candidate_mask.sum() + 20 * _ROWS_AT_ONCE < scores.size / 2


@pytest.mark.parametrize("seed", range(30))
def test_small_random_shards_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    num_rows, num_dims, k = rng.integers(1, [400, 6, 8])
    vectors = rng.integers(-3, 4, (num_rows, num_dims)) * rng.integers(
        0, 3, (num_rows, 1)
    )
    result = SortedLists(np.arange(num_rows), vectors).search(
        np.arange(num_rows), vectors, k
    )
    expected = [
        (query_id, row, scores[row])
        for query_id, scores in enumerate(vectors @ vectors.T)
        for row in [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
    ]
    assert list(zip(*result)) == expected


def test_threshold_tie_stops_search_only_after_checking_smaller_ids():
    index = SortedLists(np.arange(10_000), np.ones((10_000, 2)))
    result = index.search(np.array([2, -1]), np.array([[1.0, -3.0], [0.0, 0.0]]), 3)
    assert result.rows.tolist() == [0, 1, 3, 0, 1, 2]
    assert index.products < 100


def test_sharded_search_matches_brute_force_with_ties_and_duplicates(spark):
    rows = make_skewed_rows(300)
    assert run_search(
        spark, rows, ThresholdSearch(block_components=400)
    ) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize("size", [50.0, 3e6])
def test_scores_beyond_float_precision_are_exact(spark, size):
    rows = [
        (n, [size + (n * 7 % 5) / 256, size - (n % 3) / 256, n / 256], 0)
        for n in range(40)
    ]
    assert run_search(spark, rows, ThresholdSearch(3)) == brute_force_top_k(rows, 3)


def test_rejects_vector_whose_scores_could_overflow(spark):
    with pytest.raises(PySparkException, match="vector 7 may not fit"):
        quantise_embeddings(table(spark, [(7, [1e30], 0)])).collect()


def test_query_matches_reference_sql(spark, data_dir, count_scratch):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = Counter(connection.sql(queries.TOP_NEIGHBOURS_SQL).fetchall())
    assert (
        expected
        and collect_row_counts(queries.top_neighbours(spark, data_dir), "*") == expected
    )
    assert count_scratch() == 1


def test_handles_edge_case_rows(spark):
    assert run_search(spark, EDGE_CASE_ROWS, ThresholdSearch(20)) == brute_force_top_k(
        EDGE_CASE_ROWS, 20
    )
    assert not run_search(spark, EDGE_CASE_ROWS[:2], ThresholdSearch())
    assert not run_search(spark, [], ThresholdSearch())
