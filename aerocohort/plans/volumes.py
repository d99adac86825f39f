"""Low-cost archive statistics computed from bounded-size sketches and aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    trunc,
)

from aerocohort.operators.cleaning import filter_valid_readings
from aerocohort.operators.filters import apply_filters
from aerocohort.settings import FilterSettings
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, resolve_output_folder

# A quantile's rank error is at most 1/10,000 of its group's row count.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches of 2^15 buckets take up to 32 KB, and have a standard error of 0.6%.
SKETCH_BITS = 15


def approx_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate value quantiles per pollutant and unit, to help choose outlier thresholds."""
    non_negative_df = apply_filters(
        Inputs(spark, data_dir).readings(), FilterSettings(("non_negative",))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        non_negative_df.filter("parameter IS NOT NULL AND unit IS NOT NULL")
        .groupBy("parameter", "unit")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .selectExpr(
            "parameter",
            "unit",
            "percentile",
            "row_count",
            "estimates[index] AS estimate",
        )
    )


def approx_lookup_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate how many distinct places and place-days need imagery, by month, year and overall.

    Monthly sketches are persisted, then merged to produce the yearly and overall estimates.
    """
    sketch_table = StoredTable(
        spark, resolve_output_folder(spark, output, "monthly_lookups")
    )
    # Adding zero normalises -0.0 to 0.0, so that equal coordinates have equal hashes.
    coordinates_sql = "x + 0D, y + 0D"
    sketch_table.replace(
        filter_valid_readings(Inputs(spark, data_dir).readings())
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr(
                f"hll_sketch_agg(xxhash64({coordinates_sql}), {SKETCH_BITS}) AS places"
            ),
            expr(
                f"hll_sketch_agg(xxhash64({coordinates_sql}, day), {SKETCH_BITS}) AS place_days"
            ),
        )
    )
    periods_sql = "array(left(string(month), 7), left(string(month), 4), 'all')"
    return (
        sketch_table.read()
        .withColumn("period", explode(expr(periods_sql)))
        .groupBy("period")
        .agg(
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("hll_sketch_estimate(hll_union_agg(places)) AS places"),
            expr("hll_sketch_estimate(hll_union_agg(place_days)) AS place_days"),
        )
    )


def heavy_locations(
    spark: SparkSession, data_dir: str, percent: float = 1
) -> DataFrame:
    """Find stations that account for at least the given percentage of archive rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    readings = Inputs(spark, data_dir).readings().filter("location IS NOT NULL")
    location_counts = materialise(readings.groupBy("location").count())
    total_rows = location_counts.select(F.sum("count")).scalar()
    return location_counts.filter(col("count") * 100 >= total_rows * percent).select(
        "location", total_rows.alias("total_rows"), col("count").alias("estimated_rows")
    )
