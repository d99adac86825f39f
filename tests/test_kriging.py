import numpy as np
import pytest

from aerocohort.models.kriging import KrigingModel, Neighbourhood
from aerocohort.operators.proximity import add_other_prefix, radius_join
from aerocohort.sources.workspace import materialise, create_small_df
from tests.comparison import assert_same_rows

MODEL = KrigingModel(1.0, 0.5, 2.0, 0.1, 20_000.0, Neighbourhood())


def make_antimeridian_places(spark, count, max_offset_deg):
    """Generate random locations on both sides of the antimeridian for a single day."""
    offsets = np.random.default_rng(count).uniform(
        -max_offset_deg, max_offset_deg, size=(count, 3)
    )
    df = create_small_df(spark, offsets.tolist(), "x double, y double, value double")
    x_expr = "pmod(x, 360) - 180 AS x"
    day_expr = "date'2023-01-01' AS day"
    return materialise(df.selectExpr(x_expr, "y", day_expr, "1D AS aod", "value"))


def test_predict_shuffles_targets_once_with_no_shuffle_after_join(spark, capsys):
    MODEL.predict(
        make_antimeridian_places(spark, 3000, 20).drop("value"),
        make_antimeridian_places(spark, 50, 20),
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Exchange" not in plan.partition("Join")[0]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("skip_own", [False, True])
def test_dense_and_isolated_targets_use_all_stations_within_radius(spark, skip_own):
    stations_df = make_antimeridian_places(spark, 40, 0.1)
    targets_df = (
        make_antimeridian_places(spark, 3000, 0.6).union(stations_df).drop("value")
    )
    pairs_df = radius_join(
        targets_df,
        add_other_prefix(stations_df.select("x", "y")),
        MODEL.neighbourhood.radius_m,
    )
    counts_df = (
        pairs_df.filter("distance_m > 0" if skip_own else "true")
        .groupBy("x", "y")
        .count()
    )
    expected = (
        targets_df.select("x", "y")
        .join(counts_df, ["x", "y"], "left")
        .fillna(0)
        .collect()
    )
    assert any(row["count"] == 0 for row in expected)
    predictions_df = MODEL.predict(targets_df, stations_df, skip_own)
    assert_same_rows(
        predictions_df.select("x", "y", "stations"), list(map(tuple, expected))
    )
