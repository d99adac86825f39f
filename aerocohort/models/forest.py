"""Random forest pipelines with built-in preprocessing and missing value imputation."""

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, get, zeroifnull

from aerocohort.concurrency import parallel_map

log = logging.getLogger(__name__)

# Training rows per task: the minimum that justifies a task, and the maximum one should hold.
_TASK_ROWS = (4_000, 1_000_000)

# Maximum number of tasks for small datasets. This must not depend on the cluster size.
_SMALL_TASKS = 8
_LARGEST_FLOAT = "3.4E38"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``input_share`` is the fraction of features considered per split."""

    trees: int = 20
    max_depth: int = 6
    min_leaf_rows: int = 3
    input_share: float = 0.6
    seed: int = 25


@dataclass(frozen=True)
class TrainingSet:
    """Training data for one group, with the summary statistics needed to build its pipeline.

    ``rows`` contains the feature columns, a ``label`` and a ``weight``.
    """

    rows: DataFrame
    row_count: int
    label_mean: float
    label_range: tuple[float, float]
    input_means: dict[str, float | None]

    def fit(self, settings: ForestSettings, classify: bool = False) -> PipelineModel:
        """Train a random forest pipeline.

        Missing features are imputed with their training mean, in both training and inference.
        """
        stages = self._preparation()
        estimator = (RandomForestClassifier if classify else RandomForestRegressor)(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(float(settings.input_share)),
            seed=settings.seed,
            weightCol="weight",
            predictionCol="_prediction",
        )
        model = estimator.fit(PipelineModel(stages).transform(self._in_fixed_order()))
        # Copy the model to drop its training summary. The summary would serialise the session to
        # the tasks, which fails once the session has been used to observe any rows.
        stages.append(model.copy())
        if not classify:
            low, high = self.label_range
            clip_expr = (
                f"least(greatest(_prediction, {low!r}D), {high!r}D) AS prediction"
            )
            stages.append(_build_column_transformer(clip_expr))
        return PipelineModel(stages)

    def _preparation(self) -> list[Transformer]:
        """Build the stages that add the ``features`` vector and the mean label as ``baseline``."""
        # Cast to single precision to drop the last digits, which vary with summation order.
        impute_exprs = (
            f"float(greatest(least(nvl(`{name}`, double('{mean or 0}')), {_LARGEST_FLOAT}),"
            f" -{_LARGEST_FLOAT})) AS `_{name}`"
            for name, mean in self.input_means.items()
        )
        return [
            _build_column_transformer(
                f"{self.label_mean!r}D AS baseline", *impute_exprs
            ),
            VectorAssembler(
                inputCols=[f"_{n}" for n in self.input_means], outputCol="features"
            ),
        ]

    def _in_fixed_order(self) -> DataFrame:
        """Partition and sort the rows deterministically, since bagging depends on row position."""
        min_rows, max_rows = _TASK_ROWS
        min_partitions = min(math.ceil(self.row_count / min_rows), _SMALL_TASKS)
        num_partitions = max(min_partitions, math.ceil(self.row_count / max_rows))
        return self.rows.repartition(num_partitions, "_order").sortWithinPartitions(
            "_order"
        )


def build_training_sets(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    label: str = "value",
    weight: str = "1",
) -> dict[int, TrainingSet]:
    """Split a materialised DataFrame into one training set per value of ``group_col``.

    ``group_col`` must have low cardinality. ``key_cols`` identify a row within its group.
    ``label`` and ``weight`` are SQL expressions.
    """
    df = df.selectExpr(
        f"{group_col} AS _group",
        f"xxhash64({', '.join(key_cols)}) AS _order",
        f"double({label}) AS label",
        f"double({weight}) AS weight",
        *(f"`{name}`" for name in feature_cols),
    )
    stats_df = df.groupBy("_group").agg(
        expr("count(*)"),
        expr("sum(label * weight) / sum(weight)"),
        expr("min(label)"),
        expr("max(label)"),
        *(avg(name) for name in feature_cols),
    )
    return {
        group: TrainingSet(
            df.filter(f"_group = {group}"),
            count,
            mean,
            (low, high),
            dict(zip(feature_cols, means)),
        )
        for group, count, mean, low, high, *means in sorted(stats_df.collect())
    }


def fit_forests(
    spark: SparkSession,
    training_sets: Mapping[int, TrainingSet],
    settings: ForestSettings,
    classify: bool = False,
) -> dict[int, PipelineModel]:
    """Train one forest per training set in parallel."""
    forests = parallel_map(
        spark, lambda data: data.fit(settings, classify), training_sets.values()
    )
    return dict(zip(training_sets, forests))


def save_forest(forest: PipelineModel, model_dir: str) -> str:
    """Save a forest to a unique path under ``model_dir`` and return that path."""
    path = f"{model_dir}/forest-{uuid.uuid4().hex[:8]}"
    forest.save(path)
    log.info("Stored a forest at %s", path)
    return path


def score(forest: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the mean training label as ``baseline``, and the forest's ``prediction``.

    For a classifier, the prediction is the probability of label 1.
    """
    scored_df = forest.transform(df)
    if "probability" in scored_df.columns:
        probability = zeroifnull(get(vector_to_array(col("probability")), 1))
        scored_df = scored_df.withColumn("prediction", probability)
    return scored_df.select(*df.columns, "baseline", "prediction")


def score_by_group(
    forests: Mapping[int, PipelineModel], df: DataFrame, group_col: str
) -> DataFrame:
    """Score materialised rows with their group's forest, dropping groups that have no forest."""
    scored_dfs = parallel_map(
        df.sparkSession,
        lambda key: score(forests[key], df.filter(col(group_col) == key)),
        forests,
    )
    return reduce(
        DataFrame.union, scored_dfs, with_null_predictions(df).filter("false")
    )


def with_null_predictions(df: DataFrame) -> DataFrame:
    """Add the output columns of :func:`score` as nulls, for rows that have no forest."""
    return df.selectExpr("*", "double(NULL) AS baseline", "double(NULL) AS prediction")


def _build_column_transformer(*exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
