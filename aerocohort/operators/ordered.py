"""Ordered window operations on groups that are too large for a single task.

A window function processes each group in a single task. To avoid this skew, rows are
range-partitioned by group key and sort order, which splits a large group into consecutive, evenly
sized slices. Each slice is processed independently, then adjusted using a per-slice summary. A
partition boundary splits at most one group, so the summary has at most two rows per partition and
can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from aerocohort.session import get_shuffle_partitions
from aerocohort.sources.workspace import materialise

# Maximum group size for which a window runs in a single task.
ROWS_PER_WINDOW = 200_000


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums per group. ``order_col`` must be unique within each group.

    For each count column, adds ``<name>_through`` (the sum up to and including the current row)
    and ``<name>_total`` (the sum over the whole group). Group sizes are checked first, and the
    data is range-partitioned only if a group exceeds ``ROWS_PER_WINDOW``.
    """
    df = materialise(df)
    if df.groupBy(*keys).count().filter(f"count > {ROWS_PER_WINDOW}").isEmpty():
        return _with_running_totals(df, keys, order_col, count_cols)
    sliced = materialise(_assign_range_slices(df, [*keys, order_col]))
    slice_sums = sliced.groupBy("_slice", *keys).agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    group_window = Window.partitionBy(*keys)
    carryover_cols, adjusted_totals = {}, {}
    for name in count_cols:
        windows = {
            f"{name}_through": group_window.orderBy("_slice"),
            f"{name}_total": group_window,
        }
        for total_col, window in windows.items():
            carryover_cols[f"_others_{total_col}"] = F.sum(name).over(window) - col(
                name
            )
            adjusted_totals[total_col] = col(total_col) + zeroifnull(
                f"_others_{total_col}"
            )
    partial_totals = _with_running_totals(
        _repartition_by_slice(sliced), ["_slice", *keys], order_col, count_cols
    )
    return (
        _with_carryover(partial_totals, slice_sums, keys, carryover_cols)
        .withColumns(adjusted_totals)
        .drop("_slice", *carryover_cols)
    )


def rank_values(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative counts that :func:`quantile` needs to a histogram.

    The input must have ``value`` and ``count`` columns, with one row per group and value.
    """
    return running_totals(histogram, keys, "value", ["count"])


def quantile(share: float) -> Column:
    """Return an exact, linearly interpolated quantile aggregate over :func:`rank_values` output."""
    position = f"{share}D * (count_total - 1)"
    lower = f"min(IF(count_through > floor({position}), value, NULL))"
    upper = f"min(IF(count_through > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def find_value_runs(
    readings: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of equal values per group, ordered by ``measured_at``, then ``unique_id``.

    Returns one row per run of at least ``min_length`` readings, with its keys, values,
    ``run_number`` (counted over all runs in the group), ``reading_count``, ``first_id``,
    ``first_at``, ``last_at`` and ``next_at`` (the start of the next run).
    """
    partial_runs = materialise(
        _find_partial_runs(readings, keys, value_cols, min_length)
    )
    slice_summary = partial_runs.groupBy("_slice", *keys).agg(
        min_by(struct(*value_cols), "piece").alias("opening"),
        max_by(struct(*value_cols), "piece").alias("closing"),
        F.max("piece").alias("pieces"),
        F.min("first_at").alias("first_at"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_run = lag("closing").over(group_window).eqNullSafe(col("opening"))
    slice_summary = slice_summary.withColumn(
        "new_runs", col("pieces") - continues_run.cast("int")
    )
    carryover_cols = {
        "_runs_before": F.sum("new_runs").over(group_window) - col("pieces"),
        "_next_slice_at": lead("first_at").over(group_window),
    }
    return (
        _with_carryover(partial_runs, slice_summary, keys, carryover_cols)
        .groupBy(
            *keys,
            expr("piece + zeroifnull(_runs_before)").alias("run_number"),
            *value_cols,
        )
        .agg(
            expr("sum(reading_count) AS reading_count"),
            expr("min_by(first_id, _slice) AS first_id"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("max_by(nvl(next_at, _next_slice_at), _slice) AS next_at"),
        )
        .filter(col("reading_count") >= min_length)
    )


def _with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name in count_cols
            for suffix, end in frame_ends.items()
        }
    )


def _find_partial_runs(
    readings: DataFrame, keys: Sequence[str], value_cols: Sequence[str], min_length: int
) -> DataFrame:
    """Find runs within each slice, keeping short ones only if they may cross a slice boundary."""
    order_cols = ["measured_at", "unique_id"]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    value = struct(*value_cols)
    flagged = _repartition_by_slice(
        _assign_range_slices(readings, [*keys, *order_cols])
    ).withColumns(
        {
            "opens": ~lag(value).over(slice_window).eqNullSafe(value),
            "closes": ~lead(value).over(slice_window).eqNullSafe(value),
            "next_at": lead("measured_at").over(slice_window),
        }
    )
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_boundary = "piece = 1 OR next_at IS NULL"
    # Most runs contain a single reading, so it is cheaper to filter them out before aggregating.
    return (
        flagged.withColumn("piece", count_if("opens").over(cumulative_window))
        .filter(f"{min_length} <= 1 OR NOT (opens AND closes) OR {at_boundary}")
        .groupBy("_slice", *keys, "piece", *value_cols)
        .agg(
            expr("count(*) AS reading_count"),
            expr("max(IF(opens, unique_id, NULL)) AS first_id"),
            expr("min(measured_at) AS first_at"),
            expr("max(measured_at) AS last_at"),
            expr("IF(count(next_at) = count(*), max(next_at), NULL) AS next_at"),
        )
        .filter(f"reading_count >= {min_length} OR {at_boundary}")
    )


def _assign_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_slice``.

    Range boundaries are sampled, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn("_slice", spark_partition_id())


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition directly by slice ID for a window, as hashing would put several in one task."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")


def _with_carryover(
    df: DataFrame,
    slice_summary: DataFrame,
    keys: Sequence[str],
    carryover_cols: dict[str, Column],
) -> DataFrame:
    """Join carryover columns from other slices onto groups that span multiple slices."""
    join_key = struct("_slice", *keys).alias("_address")
    multi_slice_groups = slice_summary.select(
        join_key,
        count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *(column.alias(name) for name, column in carryover_cols.items()),
    ).filter("_slices > 1")
    return (
        df.select("*", join_key)
        .join(broadcast(multi_slice_groups), "_address", "left")
        .drop("_address", "_slices")
    )
