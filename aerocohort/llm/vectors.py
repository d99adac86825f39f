"""Quantise embeddings to integer vectors and join queries against them in blocks.

Integer scores are independent of summation order, so results don't depend on how the data is
partitioned.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, size, struct

from aerocohort.operators.blocks import JoinSide, block_nested_loop_join

# Maximum number of vector components per query block or candidate shard. Each takes 8 bytes.
BLOCK_COMPONENTS = 2**21


def quantise_embeddings(
    embeddings: DataFrame, *extra_cols: str, scale: int = 256
) -> DataFrame:
    """Return one row per ``vec_id``, with ``vector`` set to ``floor(scale * embedding)``.

    Rows are dropped if their id, embedding or any of ``extra_cols`` is null, or if any component is
    null or non-finite. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored. Vectors may be empty or differ in length; missing components are treated as 0. Raises
    an error if a vector is large enough that its scores could overflow 64 bits.
    """
    scaled_sql = f"transform(embedding, x -> {scale} * double(x))"
    in_range_sql = (
        f"aggregate(scaled, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < {2**63}D"
    )
    error_sql = (
        "raise_error(concat('The scores of vector ', vec_id, ' may not fit 64 bits'))"
    )
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", *extra_cols)
        .dropna()
        .filter("forall(embedding, x -> abs(double(x)) < double('inf'))")
        .withColumn("scaled", expr(scaled_sql))
        .withColumn(
            "vector",
            expr(f"IF({in_range_sql}, transform(scaled, x -> floor(x)), {error_sql})"),
        )
        .groupBy("vec_id")
        .agg(F.max(struct("vector", *extra_cols)).alias("greatest"))
        .select("vec_id", "greatest.*")
    )


def apply_to_query_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    join_keys: Sequence[str] = (),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Apply ``block_fn`` to every pair of query block and candidate shard from two stored tables.

    Each query is paired exactly once with each candidate that matches it on ``join_keys``. Blocks
    and shards are assigned by id, so frequent vectors and large groups don't cause skew.
    """
    row_weight = (size("vector") + 1) / block_components
    sides = (JoinSide(df, col("vec_id"), row_weight) for df in (queries, candidates))
    return block_nested_loop_join(*sides, join_keys, block_fn, output_schema)


def top_k_per_group(scored: DataFrame, group_keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per group by ``score``, with their ``rank``.

    Ties are broken by the smaller ``vec_id``. Each task keeps only its local top ``k`` rows per
    group before the shuffle.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("score"), "vec_id")
    return scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
