"""Language identification with unigram models that marginalize over all segmentations of a text.

All languages share one public subword vocabulary and differ only in their piece probabilities.
These are learned by expectation maximization over word counts: tasks compute expected piece counts
and Spark aggregates them. Texts are scored with the forward algorithm, without a shuffle.
"""

from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode

from aerocohort.llm.corpus import apply_arrow_udf, store, with_udf_columns
from aerocohort.llm.kernels.arrays import SLICE_BYTES
from aerocohort.llm.kernels.lattice import PieceTrie, UnigramModel, spaced_words
from aerocohort.llm.vocabularies import read_ranks
from aerocohort.sources.workspace import create_small_df, temporary_tables

# Limits the size of the model, which holds a value per language and piece and is sent to every task.
MAX_LANGUAGES = 256

# Pseudocount added for every language and piece, so that no piece has zero probability.
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts a document's language from its text alone."""

    model: UnigramModel

    @classmethod
    @temporary_tables()
    def fit(
        cls,
        docs: DataFrame,
        rank_file: Path | str,
        documents_per_language: int = 2_000,
        iterations: int = 3,
    ) -> Self:
        """Fit the model on rows where both ``text`` and ``lang`` are non-null.

        Languages with more than ``documents_per_language`` rows are downsampled to about that many
        by a hash of the document id. Duplicate texts count once. Raises ``ValueError`` if there
        are more than ``MAX_LANGUAGES`` languages.
        """
        labelled_docs = docs.selectExpr(
            "doc_id", "text", "string(lang) AS lang"
        ).filter("lang IS NOT NULL")
        doc_counts = dict(
            sorted(
                labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
            )
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
        word_counts = store(
            _count_words(labelled_docs, doc_counts, documents_per_language)
        )
        trie = PieceTrie(list(read_ranks(rank_file)))
        piece_counts = np.zeros((trie.size, len(doc_counts)))
        model = UnigramModel(
            trie,
            list(doc_counts),
            np.log(list(doc_counts.values())),
            _log_shares(piece_counts),
        )
        for _ in range(iterations):
            piece_counts = _compute_expected_counts(word_counts, model)
            model = model._replace(log_probabilities=_log_shares(piece_counts))
        observed = np.flatnonzero(piece_counts.any(axis=0))
        languages = [model.languages[i] for i in observed]
        log_priors = model.log_priors[observed]
        log_probabilities = model.log_probabilities[:, observed]
        return cls(UnigramModel(trie, languages, log_priors, log_probabilities))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text``.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties are broken by language name. Rows are scored independently, including
        duplicates. Existing columns with these two names are replaced and all others pass through.
        Empty input gives empty output. A contiguous run of letters is treated as one word,
        regardless of length.
        """
        # Larger slices reuse more words, but need memory for a score per word and language.
        slice_bytes = 16 * SLICE_BYTES // max(len(self.model.languages), 4)
        output_schema = "lang_pred string, score double"
        return with_udf_columns(docs, self.model.identify, output_schema, slice_bytes)


def _count_words(
    labelled_docs: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Count each ``word`` per ``language`` index in a stratified sample of the documents."""
    fractions = [
        (lang, i, sample_size / n_docs)
        for i, (lang, n_docs) in enumerate(doc_counts.items())
    ]
    fractions_df = create_small_df(
        labelled_docs.sparkSession, fractions, "lang string, language int, share double"
    )
    return (
        labelled_docs.join(broadcast(fractions_df), "lang")
        .filter(f"pmod(xxhash64(doc_id), {2**40}) < share * {2**40}")
        .select("language", "text")
        .distinct()
        .select(
            "language",
            explode(apply_arrow_udf(spaced_words, "array<binary>")).alias("word"),
        )
        .groupBy("language", "word")
        .count()
    )


def _compute_expected_counts(word_counts: DataFrame, model: UnigramModel) -> np.ndarray:
    totals = (
        word_counts.mapInArrow(
            model.expected_counts, "piece bigint, language bigint, expected double"
        )
        .groupBy("piece", "language")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    piece_counts = np.zeros_like(model.log_probabilities)
    piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "expected"
    ].to_numpy()
    return piece_counts


def _log_shares(piece_counts: np.ndarray) -> np.ndarray:
    smoothed = piece_counts + SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=0))
