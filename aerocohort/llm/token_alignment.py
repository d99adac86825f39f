"""Align the output of two tokenizers for distillation and vocabulary transfer.

Tokens from A and B are *linked* if their byte ranges overlap, and shared token boundaries split a
text into *groups*. Tasks compute both with merge-path partitioning (see ``kernels.merge_path``),
without shuffling any text or tokens.

Links are counted per token id pair across the corpus. To score a document's links against those
counts, the most frequent pairs are broadcast and only the links of the remaining pairs are joined.
This bounds the broadcast size and avoids hot join keys.
"""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from aerocohort.llm.corpus import store, sanitize_text
from aerocohort.llm.kernels.token_pairs import (
    ByteLevelEncoder,
    TokenPairCodec,
    SentencePieceEncoder,
    align_texts,
)
from aerocohort.llm.vocabularies import read_byte_level_tokens, read_pieces
from aerocohort.operators.joins import shuffle_join
from aerocohort.session import session_settings
from aerocohort.sources.workspace import releases_scratch

ALIGNMENT_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, group: int>>",
    "groups": "string",
    "pairs": "binary",
} | dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint")

# Pairs use more memory than their source texts, so process them in smaller batches than usual.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.block.size": str(16 * 2**20),
}

_SCORES_SCHEMA = "n_best bigint, count_sum bigint, rare array<bigint>"


class TokenAligner:
    """Aligns a byte-level BPE in a ``.json`` file (A) with a SentencePiece ``.model`` (B).

    At most ``shared_pairs`` token id pairs, of 17 bytes each, are broadcast.
    """

    def __init__(
        self,
        byte_level_file: Path | str,
        sentencepiece_file: Path | str,
        shared_pairs: int = 1_000_000,
    ) -> None:
        a_file = Path(byte_level_file)
        b_file = Path(sentencepiece_file)
        self._a = ByteLevelEncoder(a_file.read_bytes(), read_byte_level_tokens(a_file))
        self._b = SentencePieceEncoder(b_file.read_bytes(), read_pieces(b_file))
        self._numbers = TokenPairCodec(len(self._a.sizes), len(self._b.sizes))
        self._shared_pairs = shared_pairs

    def align(
        self, docs: DataFrame, columns: Sequence[str] = tuple(ALIGNMENT_COLUMN_TYPES)
    ) -> DataFrame:
        """Return each row's ``doc_id`` and the requested columns from ``ALIGNMENT_COLUMN_TYPES``.

        Both tokenizers encode ``text`` with a leading space, without truncation or special tokens.
        Each link holds its token positions ``a`` and ``b`` and its ``group``, all zero-based.
        ``groups`` serializes the ids, e.g. ``a1,a2|b1;a3|b2,b3``. ``pairs`` packs the linked token
        ids for use by the other methods.

        A text has no tokens, links or groups if it is null or empty, or if either tokenizer fails
        to round-trip it byte for byte. Rows are aligned independently, including duplicates and
        rows with null ids. Other columns are ignored. Empty input returns an empty result.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        schema = _after(
            texts.drop("text"),
            ", ".join(f"{n} {ALIGNMENT_COLUMN_TYPES[n]}" for n in columns),
        )
        return texts.mapInArrow(
            partial(align_texts, self._a, self._b, schema.names), schema
        )

    def pair_counts(self, aligned: DataFrame) -> DataFrame:
        """Return the link ``count`` for each observed ``pair`` of ``a_id`` and ``b_id``.

        ``is_best`` marks the pairs with the highest count for their B id, including ties. These
        pairs map B's vocabulary to A's. Only the ``pairs`` column is read.
        """
        # The window partition for each B id is bounded by A's vocabulary size.
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        b_vocab_size = self._numbers.b_ids
        return (
            aligned.select("pairs")
            .mapInArrow(self._numbers.total, "pair bigint, count bigint")
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .selectExpr(
                "*",
                f"int(pair DIV {b_vocab_size}) AS a_id",
                f"int(pair % {b_vocab_size}) AS b_id",
            )
            .withColumn("is_best", col("count") == max_count)
        )

    @releases_scratch
    def agreement(self, aligned: DataFrame) -> DataFrame:
        """Score each row's links against the :meth:`pair_counts` of all rows.

        ``n_best`` counts the row's links whose pair ``is_best``, and ``count_sum`` sums its links'
        pair counts; both are 0 for rows without links. They replace ``pairs`` and any existing
        columns with the same names. Other columns pass through. Duplicate rows are each counted.
        """
        passthrough_cols = (
            f"`{name}`" for name in aligned.drop("pairs", "n_best", "count_sum").columns
        )
        with session_settings(aligned.sparkSession, _SMALL_BATCH_CONF):
            return self._judged(
                store(aligned.select(struct(*passthrough_cols).alias("row"), "pairs"))
            )

    def _judged(self, aligned: DataFrame) -> DataFrame:
        counts = store(self.pair_counts(aligned).select("pair", "count", "is_best"))
        top_pairs = (
            counts.orderBy(desc("count"), "pair").limit(self._shared_pairs).toArrow()
        )
        score_fn = partial(
            self._numbers.score, aligned.sparkSession.sparkContext.broadcast(top_pairs)
        )
        scored = store(
            aligned.mapInArrow(
                score_fn, _after(aligned.select("row"), _SCORES_SCHEMA)
            ).withColumn("number", monotonically_increasing_id())
        )
        rare_pairs = scored.select("number", explode("rare").alias("pair"))
        rare_scores = (
            shuffle_join(rare_pairs, counts, ["pair"])
            .groupBy("number")
            .agg(
                count_if("is_best").alias("rare_best"), F.sum("count").alias("rare_sum")
            )
        )
        return store(
            shuffle_join(
                scored.drop("rare"), rare_scores, ["number"], "left"
            ).selectExpr(
                "row.*",
                "n_best + nvl(rare_best, 0) AS n_best",
                "count_sum + nvl(rare_sum, 0) AS count_sum",
            )
        )


def _after(df: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])
