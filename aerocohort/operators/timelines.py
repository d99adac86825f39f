"""Time-series operators: rolling aggregates, as-of joins, interpolation and interval merging.

No window function here runs over all raw rows of a station or cell. Each runs over a short time
slice, or over one aggregate per slice or day, so the time range bounds the partition size even
for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lag,
    last,
    lit,
    pmod,
    unix_micros,
)

from aerocohort.functions.instants import DAY_MICROS, time_bucket_index
from aerocohort.operators.joins import shuffle_join, salt_hot_keys
from aerocohort.sources.workspace import materialise

# Number of time slices per day for rolling aggregates. Each slice can run in its own task.
SLICES_PER_DAY = 96


def compute_trailing_levels(readings: DataFrame) -> DataFrame:
    """Compute lag values and trailing 24-hour aggregates per ``location`` and ``measured_at``.

    The 24-hour window has three parts: the start of the current slice, the full slices before it,
    and the end of the same slice a day earlier. Full slices are pre-aggregated and the two partial
    slices use running aggregates, so the cost per row doesn't grow with the readings per day.
    """
    slice_micros = DAY_MICROS // SLICES_PER_DAY
    keys = ["slice", "location"]
    agg_funcs = {"n": "sum", "total": "sum", "peak": "max"}
    timestamp_stats = materialise(
        readings.groupBy("location", "measured_at")
        .agg(
            expr("count(*) AS n"),
            expr("sum(value) AS total"),
            expr("max(value) AS peak"),
        )
        .withColumn("slice", time_bucket_index(col("measured_at"), slice_micros))
        .withColumn("level", expr("struct(measured_at, total / n AS value)"))
    )
    location_window = Window.partitionBy("location").orderBy("slice")
    full_slices_window = location_window.rangeBetween(1 - SLICES_PER_DAY, -1)
    aggs = {name: expr(f"{func}({name})") for name, func in agg_funcs.items()}
    prior_slice_stats = (
        timestamp_stats.groupBy(*keys)
        .agg(
            F.max("level").alias("level"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .select(
            *keys,
            lag("level").over(location_window).alias("eve"),
            *(
                agg.over(full_slices_window).alias(f"{name}_between")
                for name, agg in aggs.items()
            ),
        )
    )
    partial_slices = (
        timestamp_stats.selectExpr("*", "explode(array(true, false)) AS today")
        .withColumn("slice", expr(f"IF(today, slice, slice + {SLICES_PER_DAY})"))
        .withColumn("clock", pmod(unix_micros("measured_at"), lit(slice_micros)))
    )
    slice_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # The previous day's row at the same time of day sorts first, so desc_window includes it.
    asc_window = slice_window.orderBy("clock")
    desc_window = slice_window.orderBy(desc("clock"), "today")
    running_aggs = {
        "before": expr("last(IF(today, level, NULL), true)").over(asc_window)
    }
    for name, func in agg_funcs.items():
        running_aggs[f"{name}_today"] = expr(f"{func}(IF(today, {name}, NULL))").over(
            asc_window
        )
        running_aggs[f"{name}_eve"] = expr(f"{func}(IF(today, NULL, {name}))").over(
            desc_window
        )
    count_sql, total_sql = (
        " + ".join(f"zeroifnull({name}_{part})" for part in ("eve", "between", "today"))
        for name in ("n", "total")
    )
    return shuffle_join(
        partial_slices.withColumns(running_aggs).filter("today"),
        prior_slice_stats,
        keys,
    ).selectExpr(
        "location",
        "measured_at",
        "nvl(before, eve).measured_at AS previous_at",
        "nvl(before, eve).value AS previous_value",
        f"{count_sql} AS count_24h",
        f"try_divide({total_sql}, {count_sql}) AS mean_24h",
        "greatest(peak_eve, peak_between, peak_today) AS max_24h",
    )


def asof_join(days: DataFrame, samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest sample strictly before each ``day`` per key, with no lookback limit.

    Samples have ``time``, ``day`` and ``value`` columns, and values with the same time are
    averaged. Adds ``sample``, a struct of these three columns, or null if there is no match.
    """
    latest_per_day = (
        samples.groupBy(*keys, "day", "time")
        .agg(avg("value").alias("value"))
        .groupBy(*keys, "day")
        .agg(
            expr(
                "struct(max(time) AS time, day, max_by(value, time) AS value) AS sample"
            )
        )
    )
    lookups = days.select(*keys, "day").distinct().withColumn("asked", lit(True))
    # Lookup rows sort first within a day, which excludes same-day samples from their frame.
    asof_window = Window.partitionBy(*keys).orderBy("day", desc_nulls_last("asked"))
    return (
        lookups.unionByName(latest_per_day, allowMissingColumns=True)
        .withColumn("sample", last("sample", ignorenulls=True).over(asof_window))
        .filter("asked")
        .drop("asked")
    )


def interpolate(
    df: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    tolerance_micros: int,
) -> DataFrame:
    """Add ``value_columns`` to each row by linear interpolation between adjacent observations.

    Both inputs need an ``instant`` column, and observations must be unique per key and instant.
    Values are null unless there is an exact match or an observation within the tolerance on both
    sides. ``df`` is scanned twice.
    """
    columns = df.columns
    micros = "unix_micros(instant)"
    df = df.selectExpr(
        "*", f"{micros} AS _at", f"floor({micros} / {DAY_MICROS}) AS _day"
    )
    first_day, last_day = (
        f"floor((double({micros}) {op} {tolerance_micros}) / {DAY_MICROS})"
        for op in "-+"
    )
    observations = observations.selectExpr(
        *keys,
        f"{micros} AS _at",
        f"explode(sequence({first_day}, {last_day})) AS _day",
        f"struct({micros} AS _at, {', '.join(value_columns)}) AS _seen",
    )
    df, observations, salt_columns = salt_hot_keys(df, observations, [*keys, "_day"])
    # Observations sort before rows with the same timestamp, so lag() alone finds an exact match.
    day_window = Window.partitionBy("_day", *keys, *salt_columns).orderBy(
        "_at", isnull("_seen")
    )
    weight_sql = f"""IF(_at - _before._at <= {tolerance_micros} AND _after._at - _at <= {tolerance_micros},
                    zeroifnull(try_divide(_at - _before._at, _after._at - _before._at)), NULL)"""
    return (
        df.unionByName(observations, allowMissingColumns=True)
        .withColumn("_before", expr("lag(_seen) IGNORE NULLS").over(day_window))
        .withColumn("_next", expr("lead(_seen) IGNORE NULLS").over(day_window))
        .filter("_seen IS NULL")
        .withColumn("_after", expr("IF(_before._at = _at, _before, _next)"))
        .withColumn("_weight", expr(weight_sql))
        .selectExpr(
            *columns,
            *(
                f"_before.{c} + _weight * (_after.{c} - _before.{c}) AS {c}"
                for c in value_columns
            ),
        )
    )


def merge_intervals(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each location's intervals that overlap or are at most ``gap_micros`` apart.

    Each interval has ``first_at``, ``last_at`` and a ``messages`` count. Merged intervals also
    get ``silence_seconds``, the gap since the previous interval.
    """
    location_window = Window.partitionBy("location").orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "silence", unix_micros("first_at") - unix_micros(max_prior_end)
        )
        .withColumn(
            "spell", count_if(col("silence") > gap_micros).over(location_window)
        )
        .groupBy("location", "spell")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(messages) AS messages"),
            expr("IF(spell > 0, max(silence) DIV 1000000, NULL) AS silence_seconds"),
        )
        .drop("spell")
    )
