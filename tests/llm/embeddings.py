"""Synthetic test embeddings and brute-force reference scoring."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aerocohort.sources.workspace import create_small_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"

CLASHING_COLUMNS = (
    "vector scaled greatest group scope block shard cell task score rank windows"
)

EDGE_CASE_ROWS = [
    (0, [1.0, 0.5], 1),
    (0, [1.0, 0.5], 1),
    (1, [1.0, 0.25], 1),
    (2, [1.0, 0.25], 2),
    (-3, [1.0, 0.25, 9.0], 2),
    (4, [], 1),
    (5, [0.0, 0.0], 2),
    (6, [-1.0, -0.001], 1),
    (7, [0.5, 0.5], 2),
    (7, [1.0, 0.0], 2),
    (8, [1.0, 0.2], None),
    (9, None, 1),
    (10, [1.0, None], 1),
    (11, [math.nan, 1.0], 2),
    (12, [1.0, -math.inf], 2),
    (13, [0.01] * 5000, 2),
    (None, [1.0, 0.2], 2),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with extra columns that collide with internal column names."""
    extra_cols = (f"'mine' AS `{name}`" for name in CLASHING_COLUMNS.split())
    return create_small_df(spark, rows, SCHEMA).selectExpr("*", *extra_cols).coalesce(3)


def make_skewed_rows(count: int) -> list[tuple]:
    """Generate rows with many ties, where one vector and one label each cover about a third."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (count, 4)) / 256
    vectors[rng.random(count) < 1 / 3] = vectors[0]
    labels = np.where(rng.random(count) < 1 / 3, 0, rng.integers(1, 6, count))
    return list(zip(rng.permutation(count).tolist(), vectors.tolist(), labels.tolist()))


def make_varied_norm_vectors(count: int) -> np.ndarray:
    """Generate isotropic 64-dimensional integer vectors, a few with much larger norms."""
    rng = np.random.default_rng(0)
    scales = rng.lognormal(0, 0.6, (count, 1))
    return np.floor(32 * scales * rng.normal(size=(count, 64)))


def get_valid_vectors(rows: list[tuple]) -> dict[int, tuple[list[int], int | None]]:
    """Map each ID to its lexicographically greatest valid quantized vector and that row's label."""
    valid_rows = [
        ([math.floor(256 * x) for x in vector], vec_id, label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return {
        vec_id: (vector, label)
        for vector, vec_id, label in sorted(valid_rows, key=lambda r: r[0])
    }


def rank_neighbours(query_id: int, rows: dict[int, tuple]) -> list[tuple[int, int]]:
    """Return (ID, dot product) for every other row, ordered by descending score, then ID."""
    query = rows[query_id][0]
    scores = [
        (n, sum(a * b for a, b in zip(query, rows[n][0])))
        for n in rows
        if n != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))
