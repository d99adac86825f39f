"""Score toxicity with a weighted finite-state clause grammar.

A lexicon maps words to classes. The composed insult, threat, target, negation and reported-speech
transducers assign each clause a weight, so "you idiot" gets a high weight, while "you are not an
idiot" or "kill the process" gets little or none. Logistic regression converts a text's total weight
and length into a probability. Scoring requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, struct

from aerocohort.llm.corpus import sample_labelled_examples, store, with_udf_columns
from aerocohort.llm.grammar import build_abuse_grammar
from aerocohort.llm.kernels.additive import logistic
from aerocohort.llm.kernels.clauses import ClauseScorer, LexiconEntry
from aerocohort.llm.lexicon import CORE_LEXICON, learn_lexicon
from aerocohort.sources.workspace import temporary_tables

# Logistic regression features and the coefficients used without training data. With these defaults,
# a targeted insult makes a short text toxic, but an isolated profanity doesn't.
PREDICTORS = ("1D", "ln(clause_weight + 0.1D)", "ln(1 + n_words / 50)")
DEFAULT_COEFFICIENTS = (-1.0, 4.0, -1.0)

_MATCHES_SCHEMA = "n_words bigint, clause_weight double, clauses array<struct<text string, weight double>>"


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores a document's toxicity using only its text.

    An unfitted scorer uses a small English lexicon, or one supplied by
    :func:`~aerocohort.llm.lexicon.build_lexicon`.
    """

    lexicon: Mapping[str, LexiconEntry] = field(default_factory=CORE_LEXICON.copy)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    @temporary_tables()
    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> Self:
        """Extend the lexicon and fit the coefficients on up to ``max_examples`` labelled documents.

        The learned words are insults and target, negation or reported-speech cues, in any language.
        ``labels`` marks documents as ``toxic`` or not. Null labels are ignored, and duplicate texts
        count once. With no examples, the scorer is unchanged.
        """
        examples = store(
            sample_labelled_examples(docs, labels, "toxic", max_examples)
            .groupBy("text", "label")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        scorer = replace(self, lexicon=learn_lexicon(examples, self.lexicon))
        training_data = (
            scorer._matches(examples)
            .selectExpr("doc_id", "label", *PREDICTORS)
            .toArrow()
        )
        _, targets, *features = (
            column.to_numpy() for column in training_data.sort_by("doc_id").columns
        )
        coefficients = _fit_logistic_regression(
            np.column_stack(features), targets, np.array(self.coefficients)
        )
        return replace(scorer, coefficients=tuple(coefficients.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and supporting columns.

        These are ``n_words``, the matched ``clauses`` in lowercase, and their ``clause_weight``.
        Null text is scored as empty text, which has no clauses. Rows are scored independently,
        including duplicates. Other columns pass through, but existing columns with these four names
        are replaced. Empty input returns an empty result.
        """
        return self._matches(docs).withColumn("score", 1 / (1 + exp(-self._log_odds())))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with all columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("score") < threshold).select("row.*")

    def _matches(self, docs: DataFrame) -> DataFrame:
        return with_udf_columns(
            docs,
            ClauseScorer(build_abuse_grammar(), self.lexicon).matches,
            _MATCHES_SCHEMA,
        )

    def _log_odds(self) -> Column:
        return sum(
            expr(term) * weight for term, weight in zip(PREDICTORS, self.coefficients)
        )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate the MAP coefficients under a unit-variance normal prior with damped Newton steps."""
    coefficients = prior.copy()
    for _ in range(50):
        probabilities = logistic(features @ coefficients)
        gradient = features.T @ (targets - probabilities) - (coefficients - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, 2 * np.abs(step).max())
    return coefficients
