"""Mergeable quantile sketches with a relative error bound (DDSketch), stored as DataFrame rows.

A sketch counts non-negative values in buckets whose boundaries grow geometrically. Merging sums the
counts, so the result is independent of partitioning, row order and task retries. Any number of
values between 1e-9 and 1e9 fits in about 2,100 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Maximum error of a quantile estimate, as a fraction of the true value.
RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_BUCKET_ESTIMATE_SQL = f"nvl(2 * pow({_GAMMA}D, bucket) / {_GAMMA + 1}D, 0)"


def build_sketches(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a sketch of ``value`` per key, as a ``count`` per ``bucket`` (null for zero values)."""
    bucket = expr(f"ceil(ln(value) / {math.log(_GAMMA)}D) AS bucket")
    return values.groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same keys."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def truncate_sketches(sketches: DataFrame, upper_bound_sql: str) -> DataFrame:
    """Keep the buckets whose estimated value does not exceed the given SQL expression."""
    return sketches.filter(f"{_BUCKET_ESTIMATE_SQL} <= {upper_bound_sql}")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and one named column per quantile."""
    key_window = Window.partitionBy(*keys)
    estimates = (
        expr(
            f"min(IF(so_far > {quantile}D * (total - 1), {_BUCKET_ESTIMATE_SQL}, NULL)) AS {name}"
        )
        for name, quantile in quantiles.items()
    )
    return (
        sketches.withColumn("so_far", F.sum("count").over(key_window.orderBy("bucket")))
        .withColumn("total", F.sum("count").over(key_window))
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
