"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

Each task pre-tokenises its texts with the standard split pattern and encodes each distinct piece
once. Pieces of similar length are batched into a padded matrix, where each step merges the leftmost
lowest-ranked pair in every row. Only pieces over 512 bytes, such as a long run of one letter, are
merged individually. No shuffle is required.
"""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerocohort.llm.corpus import apply_arrow_udf, with_udf_columns
from aerocohort.llm.kernels.arrays import SLICE_BYTES
from aerocohort.llm.kernels.merges import BytePairCoder
from aerocohort.llm.vocabularies import read_ranks

# Larger slices repeat each distinct piece more often, so deduplication saves more work.
_SLICE_BYTES = 2 * SLICE_BYTES


class BytePairTokenizer:
    """BPE tokenizer that uses the merge ranks in a ``.tiktoken`` file, without special tokens."""

    def __init__(self, rank_file: Path | str) -> None:
        self._coder = BytePairCoder(read_ranks(rank_file))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's ``text`` into a ``token_ids`` column, without truncation.

        Null or empty text yields no tokens. Rows are encoded independently, including duplicates.
        An existing ``token_ids`` column is replaced; other columns pass through unchanged.
        Empty input returns an empty result.
        """
        token_ids = apply_arrow_udf(
            self._coder.encode, "array<int>", slice_bytes=_SLICE_BYTES
        )
        return docs.withColumn("token_ids", token_ids)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

        The result is null if the array is null or contains a null or unknown id.
        """
        token_ids = col("token_ids").try_cast("array<int>")
        return encoded.withColumn(
            "decoded", apply_arrow_udf(self._coder.decode, "binary", token_ids)
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` then :meth:`decode` with one Python worker per task instead of two."""
        schema = "token_ids array<int>, decoded binary"
        return with_udf_columns(docs, self._coder.round_trip, schema, _SLICE_BYTES)
