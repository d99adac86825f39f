"""Feature encoders fitted on each set's training rows: location PCA and target encoding.

Encoders are fitted on pre-aggregated cohort rows, weighted by each group's row ``count``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aerocohort.operators.categories import unpivot_categories
from aerocohort.operators.windows import IS_TRAINING, SET_COLUMN

PCA_COORDINATE_COLUMNS = ("pca_lat", "pca_lng")


def location_axes(grouped_df: DataFrame) -> DataFrame:
    """Compute the centroid and principal axes of each set's (y, x) training locations.

    Sets with fewer than two distinct training locations are omitted. The first axis has the greater
    variance. Each axis is oriented so that its largest-magnitude component is positive, with ties
    going to the y component.
    """
    training_df = grouped_df.filter(IS_TRAINING)
    centroids = (
        training_df.groupBy(SET_COLUMN)
        .agg(
            expr("sum(count * y) / sum(count) AS centre_y"),
            expr("sum(count * x) / sum(count) AS centre_x"),
            expr("min(x) < max(x) OR min(y) < max(y) AS spread_out"),
        )
        .filter("spread_out")
    )
    angle_sql = "atan2(2 * sum(count * dy * dx), sum(count * (dy * dy - dx * dx))) / 2"
    # Safe to broadcast: there is one centroid per set, and the settings bound the number of sets.
    return (
        training_df.join(broadcast(centroids), SET_COLUMN)
        .selectExpr("*", "y - centre_y AS dy", "x - centre_x AS dx")
        .groupBy(SET_COLUMN, "centre_y", "centre_x")
        .agg(expr(angle_sql).alias("angle"))
        .selectExpr(
            SET_COLUMN,
            "centre_y",
            "centre_x",
            f"{_orient_axis_sql('cos(angle)', 'sin(angle)')} AS first_axis",
            f"{_orient_axis_sql('(-sin(angle))', 'cos(angle)')} AS second_axis",
        )
    )


def _orient_axis_sql(y: str, x: str) -> str:
    sign = f"sign(IF(abs({y}) >= abs({x}) - 1E-12, {y}, {x}))"
    return f"struct({sign} * {y} AS y, {sign} * {x} AS x)"


def with_pca_coordinates(df: DataFrame, axes: DataFrame) -> DataFrame:
    """Add ``pca_lat`` and ``pca_lng`` by projecting each centred location onto its set's axes.

    Both columns are null for sets without fitted axes.
    """
    projection_sql = "(y - centre_y) * {0}.y + (x - centre_x) * {0}.x"
    return df.join(broadcast(axes), SET_COLUMN, "left").selectExpr(
        *(f"`{name}`" for name in df.columns),
        f"{projection_sql.format('first_axis')} AS pca_lat",
        f"{projection_sql.format('second_axis')} AS pca_lng",
    )


def fit_target_encoding(grouped_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Encode each set's categories as their mean training ``value``.

    A regression tree's optimal categorical split is always a threshold in this ordering, so
    features of any cardinality are supported.
    """
    return (
        unpivot_categories(grouped_df.filter(IS_TRAINING), features)
        .groupBy(SET_COLUMN, "feature", "category")
        .agg(expr("sum(count * value) / sum(count) AS code"))
    )
