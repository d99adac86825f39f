"""Block nested loop join that cogroups two tables into bounded blocks for matrix operations."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from aerocohort.operators.joins import LookupTable

# Minimum block size, as a fraction of a full block, when splitting a group to use idle cores.
_MIN_BLOCK_FRACTION = 1 / 32


class JoinSide(NamedTuple):
    """A materialised table, a unique row identifier, and the fraction of a block each row uses."""

    rows: DataFrame
    identity: Column
    load: Column


def block_nested_loop_join(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    block_func: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    num_groups: int = 1,
) -> DataFrame:
    """Apply ``block_func`` to every pair of left and right blocks with the same join keys.

    Each pair of matching rows is processed exactly once, and skewed keys are split across tasks.
    Blocks may be empty. No input rows are collected to the driver. If the rows are known to span
    ``num_groups`` groups, each group uses only its share of the cores, which reduces replication.
    """
    num_cores = left.rows.sparkSession.sparkContext.defaultParallelism
    min_right_blocks = f"least(ceil(right_load / {_MIN_BLOCK_FRACTION}D), {math.ceil(num_cores / num_groups)})"
    sizes_df = (
        left.rows.select(*keys, left.load.alias("left_load"))
        .unionByName(right.rows.select(*keys, right.load.alias("right_load")), True)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("left_load", "right_load")))
        .filter("left_load > 0 AND right_load > 0")
        .selectExpr(
            *keys,
            "ceil(left_load) AS _lefts",
            f"greatest(ceil(right_load), {min_right_blocks}) AS _rights",
            "greatest(left_load * _rights, right_load * _lefts) AS _work",
        )
    )
    size_lookup = LookupTable.store(sizes_df) if keys else None
    stats_df = size_lookup.table if keys else sizes_df
    totals_df = stats_df.selectExpr("max(_lefts)", "max(_rights)", "sum(_work)")
    max_left_blocks, max_right_blocks, total_work = (
        total or 1 for total in totals_df.first()
    )
    global_counts = {"_lefts": lit(max_left_blocks), "_rights": lit(max_right_blocks)}
    # Block pairs are compute-heavy for their size, so Spark must not coalesce partitions by size.
    num_tasks = max(math.ceil(total_work), num_cores)

    def group_by_block_pair(
        side: JoinSide, block_col: str, other_block_col: str
    ) -> GroupedData:
        df = (
            size_lookup.attach(side.rows, keys, "inner")
            if keys
            else side.rows.withColumns(global_counts)
        )
        task_offset = F.hash(*keys) if keys else lit(0)
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased_cols = [
            col(name).alias(name) for name in (*side.rows.columns, "_pair", "_task")
        ]
        return (
            df.withColumn(
                block_col, pmod(xxhash64(side.identity), col(f"{block_col}s"))
            )
            .withColumn(
                other_block_col, expr(f"explode(sequence(0L, {other_block_col}s - 1))")
            )
            .withColumn("_pair", expr("_left * _rights + _right"))
            .withColumn(
                "_task", pmod(task_offset + col("_pair"), num_tasks).cast("int")
            )
            .select(aliased_cols)
            .repartitionById(num_tasks, "_task")
            .groupBy("_task", *keys, "_pair")
        )

    def process_block_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return block_func(left_block, right_block)

    cogrouped = group_by_block_pair(left, "_left", "_right").cogroup(
        group_by_block_pair(right, "_right", "_left")
    )
    return cogrouped.applyInArrow(process_block_pair, output_schema)
