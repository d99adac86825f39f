"""An interpretable quality classifier with one lookup table per feature and selected feature pair.

Features are extracted on the executors, and the tables are fitted on a bounded sample. Scoring
sums one entry from each table and needs no shuffle.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from aerocohort.llm.boosting import BoostingTrainer
from aerocohort.llm.corpus import (
    sample_labelled_examples,
    apply_arrow_udf,
    with_udf_columns,
)
from aerocohort.llm.kernels.additive import FEATURES, AdditiveModel, measure_as_lists


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a document's quality from its text alone."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        trainer: BoostingTrainer = BoostingTrainer(),
    ) -> Self:
        """Fit on at most ``max_examples`` documents, using the ``quality`` column of ``labels``.

        Null labels are ignored. With no training examples, every text scores 0.5.
        """
        examples = (
            sample_labelled_examples(docs, labels, "quality", max_examples)
            .select(
                "doc_id",
                "label",
                apply_arrow_udf(measure_as_lists, "array<double>").alias("measures"),
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = examples["measures"].combine_chunks().flatten().to_numpy()
        return cls(
            trainer.fit(
                features.reshape(-1, len(FEATURES)), examples["label"].to_numpy()
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is good, and ``weakest_term``.

        ``weakest_term`` is the term that lowers the score most (the first on ties), or null if none
        does. A null text is scored as an empty one, with all features 0. Rows are scored
        independently, including duplicates. Existing columns with these two names are replaced and
        all others pass through. Empty input gives empty output.
        """
        return with_udf_columns(
            docs, self.model.score, "score double, weakest_term string"
        )
