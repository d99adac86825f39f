"""Integer encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from aerocohort.operators.joins import LookupTable
from aerocohort.operators.ordered import running_totals


def unpivot_categories(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null ``feature``, with its string value as ``category``."""
    pairs = [
        struct(lit(name).alias("feature"), col(name).cast("string").alias("category"))
        for name in feature_cols
    ]
    return df.select("*", inline(array(*pairs))).filter("category IS NOT NULL")


def category_codes(
    df: DataFrame, feature_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Index each feature's categories from 0 in code point order, with any extra aggregates."""
    categories_df = (
        unpivot_categories(df, feature_cols)
        .groupBy("feature", "category")
        .agg(lit(1).alias("entry"), *extra_aggs)
    )
    return (
        running_totals(categories_df, ["feature"], "category", ["entry"])
        .withColumn("code", expr("int(entry_through - 1)"))
        .drop("entry", "entry_through", "entry_total")
    )


def with_category_codes(
    df: DataFrame,
    codes: LookupTable,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Set ``<feature>_code`` from a lookup table of ``feature``, ``category`` and ``code``."""
    for name in feature_cols:
        lookup_df = codes.table.filter(col("feature") == name).select(
            *by, col("category").alias("_category"), col("code").alias(f"{name}_code")
        )
        keyed_df = df.drop(f"{name}_code").withColumn(
            "_category", col(name).cast("string")
        )
        df = (
            replace(codes, table=lookup_df)
            .attach(keyed_df, [*by, "_category"])
            .drop("_category")
        )
    return df


def aggregate_mean_and_country(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``reading_count``, mean ``value`` and most frequent ``country``.

    Ties are broken by code point order, and null countries always rank last.
    """
    return (
        readings.groupBy(*keys, "country")
        .agg(expr("count(*) AS count"), expr("sum(value) AS total"))
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS reading_count"),
            expr("sum(total) / sum(count) AS value"),
            expr("min(struct(country IS NULL, -count, country)).country AS country"),
        )
    )
