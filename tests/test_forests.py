"""Test random forests for accuracy on held-out rows and for data leakage from those rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from aerocohort.models.forest import ForestSettings, score, build_training_sets
from aerocohort.plans.imagery import daily_place_features
from aerocohort.sources.workspace import create_small_df
from tests.comparison import collect_rows

SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


@pytest.fixture(scope="module")
def daily_table(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("daily")
    daily_place_features(spark, data_dir, output=str(output_dir))
    return str(output_dir / "daily_features")


def compute_mae_ratio(pdf) -> float:
    return (pdf.prediction - pdf.value).abs().mean() / (
        pdf.baseline - pdf.value
    ).abs().mean()


def test_forest_predictions_match_after_save_and_load(spark, output):
    examples = [
        (n, None if n % 5 == 0 else float(n), None, float(n)) for n in range(60)
    ]
    examples.append((60, 1e300, None, 0.0))
    df = create_small_df(spark, examples, "id int, a double, b double, value double")
    model = build_training_sets(df, "0", ["id"], ["a", "b"])[0].fit(SMALL_FOREST)
    model.save(output)
    loaded_model = PipelineModel.load(output)
    assert sorted(collect_rows(score(loaded_model, df))) == sorted(
        collect_rows(score(model, df))
    )


@pytest.mark.parametrize("label", [False, True])
def test_classifier_handles_single_class_training_data(spark, label):
    examples = [(n, float(n), label) for n in range(30)]
    df = create_small_df(spark, examples, "id int, a double, bad boolean")
    model = build_training_sets(df, "0", ["id"], ["a"], "bad")[0].fit(
        SMALL_FOREST, classify=True
    )
    assert collect_rows(score(model, df).select("prediction").distinct()) == [
        (float(label),)
    ]
