"""Random forests that predict a reading from its location and station type."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aerocohort.concurrency import parallel_map, run_concurrently
from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.models.forest import (
    ForestSettings,
    fit_forests,
    save_forest,
    score_by_group,
    build_training_sets,
)
from aerocohort.operators.categories import with_category_codes
from aerocohort.operators.encoders import (
    PCA_COORDINATE_COLUMNS,
    location_axes,
    fit_target_encoding,
    with_pca_coordinates,
)
from aerocohort.operators.features import place_features
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.windows import COHORT_KEY, IS_TRAINING, SET_COLUMN
from aerocohort.sources.inputs import Imagery
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, create_small_df

CATEGORICAL_COLUMNS = ("city", "country", "sourcetype", "mobile")

# Readings that match on these columns have identical features, since band means are per location.
PROFILE_COLUMNS = (*COORDINATE_COLUMNS, *CATEGORICAL_COLUMNS)

_LATEST_SCHEMA = "folder string, forests map<int, string>"


@dataclass(frozen=True)
class SpatialForests:
    """One forest per set, with the profiles, location axes and category codes used in training."""

    profiles: DataFrame
    axes: DataFrame
    codes: LookupTable
    forests: Mapping[int, PipelineModel]

    @classmethod
    def train(
        cls,
        profiles_df: DataFrame,
        band_mean_cols: Sequence[str],
        settings: ForestSettings,
        model_dir: str,
        only_set: int | None = None,
    ) -> Self:
        """Fit forests on the training split of ``profiles_df`` and save them under ``model_dir``.

        ``profiles_df`` is the materialised output of :func:`build_cohort_profiles`. Each run writes
        to its own subdirectory, and the ``latest`` table points to it once the run completes.
        """
        spark = profiles_df.sparkSession
        run_dir = f"{model_dir}/training-{uuid.uuid4().hex[:8]}"
        run_concurrently(
            spark,
            lambda: profiles_df.write.parquet(f"{run_dir}/profiles"),
            lambda: location_axes(profiles_df).write.parquet(
                f"{run_dir}/location_axes"
            ),
            lambda: fit_target_encoding(profiles_df, CATEGORICAL_COLUMNS).write.parquet(
                f"{run_dir}/category_codes"
            ),
        )
        untrained = cls._with_encoders(spark, run_dir, forests={})
        train_df = materialise(untrained._encode(profiles_df.filter(IS_TRAINING)))
        feature_cols = [
            *(f"{name}_code" for name in CATEGORICAL_COLUMNS),
            *PCA_COORDINATE_COLUMNS,
            *band_mean_cols,
        ]
        training_sets = build_training_sets(
            train_df, SET_COLUMN, PROFILE_COLUMNS, feature_cols, weight="count"
        )
        selected_sets = {
            set_id: data
            for set_id, data in training_sets.items()
            if only_set in (None, set_id)
        }
        forests = fit_forests(spark, selected_sets, settings)
        paths = parallel_map(
            spark, lambda forest: save_forest(forest, run_dir), forests.values()
        )
        StoredTable(spark, f"{model_dir}/latest").replace(
            create_small_df(
                spark, [(run_dir, dict(zip(forests, paths)))], _LATEST_SCHEMA
            )
        )
        return replace(untrained, forests=forests)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the forests from the latest training run in ``model_dir``."""
        run_dir, paths = StoredTable(spark, f"{model_dir}/latest").read().first()
        forests = {set_id: PipelineModel.load(path) for set_id, path in paths.items()}
        return cls._with_encoders(spark, run_dir, forests)

    def known_places(self, set_id: int) -> DataFrame:
        """Return each location's band means and mean training value (``place_level``) for a set."""
        weight = f"IF({IS_TRAINING} AND {SET_COLUMN} = {set_id}, count, NULL)"
        band_means = (
            F.max(n).alias(n) for n in self.profiles.columns if n.endswith("_mean")
        )
        weighted_mean = expr(f"sum({weight} * value) / sum({weight}) AS place_level")
        return self.profiles.groupBy(*COORDINATE_COLUMNS).agg(
            weighted_mean, *band_means
        )

    def predict(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction`` to the profiles of every set that has a forest."""
        scored_df = score_by_group(
            self.forests, materialise(self._encode(profiles_df)), SET_COLUMN
        )
        return scored_df.select(*profiles_df.columns, "baseline", "prediction")

    def _encode(self, profiles_df: DataFrame) -> DataFrame:
        return with_pca_coordinates(
            with_category_codes(
                profiles_df, self.codes, CATEGORICAL_COLUMNS, by=[SET_COLUMN]
            ),
            self.axes,
        )

    @classmethod
    def _with_encoders(
        cls, spark: SparkSession, run_dir: str, forests: Mapping[int, PipelineModel]
    ) -> Self:
        codes = LookupTable.measure(spark.read.parquet(f"{run_dir}/category_codes"))
        profiles_df = spark.read.parquet(f"{run_dir}/profiles")
        return cls(
            profiles_df, spark.read.parquet(f"{run_dir}/location_axes"), codes, forests
        )


def build_cohort_profiles(cohorts_df: DataFrame, imagery: Imagery) -> DataFrame:
    """Aggregate by cohort and profile, returning the row ``count``, mean ``value`` and band means.

    Forests use the count as the sample weight and score each profile once, regardless of how many
    readings it represents.
    """
    # Clip the mean, since rounding error can push it out of range when all values are equal.
    mean_expr = "least(greatest(avg(value), min(value)), max(value)) AS value"
    return (
        cohorts_df.groupBy(*COHORT_KEY, *PROFILE_COLUMNS)
        .agg(expr("count(*) AS count"), expr(mean_expr))
        .join(place_features(cohorts_df, imagery), list(COORDINATE_COLUMNS))
    )
