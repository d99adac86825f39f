"""Remove long repeated byte strings using a distributed sparse suffix array.

1. Texts are split into overlapping pieces, one per anchor (see ``kernels.suffixes``). Hashes of the
   pieces' leading bytes (prefixes) are counted first, so text that can't repeat is never sorted.
2. The remaining pieces are range-partitioned by the suffix at their anchor, using sampled
   boundaries. Ties are broken by document, so frequent passages don't skew the buckets.
3. Each bucket is sorted with multikey quicksort and scanned for repeats.
4. A bucket's first and last suffixes may have matches in adjacent buckets. They are split into
   narrower pieces with longer prefixes and sorted again, until the prefix is the whole string.

Strings are compared by their bytes, never by hash. A passage of many short words can fall below the
byte threshold for removal. To detect these too, the same steps are run on the texts' words, each
encoded as a fixed-width hash.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, inline, struct

from aerocohort.llm.corpus import DOCUMENT_KEY, key_columns, apply_arrow_udf, store
from aerocohort.llm.kernels.suffixes import WORD_BYTES, Anchoring, cut_out, word_codes
from aerocohort.operators.joins import shuffle_join
from aerocohort.session import get_shuffle_partitions
from aerocohort.sources.workspace import releases_scratch

_LEADS_SCHEMA = "array<struct<lead bigint, copies bigint, piece bigint, pieces bigint>>"
_RANGES_SCHEMA = (
    "document struct<rank bigint, text_hash bigint>, start bigint, end bigint, anchor bigint, "
    "bytes binary"
)
_DEDUP_RESULT_SCHEMA = "spans array<struct<start bigint, end bigint>>, kept binary"

# Count the whole words covered by ``passages``: sorted, possibly overlapping ranges of word codes.
_WORDS_IN_PASSAGES_SQL = f"""
    aggregate(
        transform(passages, at -> array(ceil(at[0] / {WORD_BYTES}), at[1] DIV {WORD_BYTES})),
        named_struct('reached', 0L, 'words', 0L),
        (seen, at) -> named_struct(
            'reached', greatest(seen.reached, at[1]),
            'words', seen.words + greatest(at[1] - greatest(seen.reached, at[0]), 0)
        )
    ).words
"""


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    bucket_bytes: int = 16 * 2**20,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it belongs to a substring of ``length`` UTF-8 bytes that also occurs at
    another position in any document, including an overlapping one in the same document. All
    occurrences are removed, including the first. ``spans`` holds the maximal removed ranges, from
    ``start`` up to ``end``. ``kept`` is binary because a removal may split a character. Each task
    sorts at most about ``bucket_bytes``.

    If ``passage_words`` is set, ``n_passage_words`` counts the words covered by a repeated run of
    that many words, ignoring differences in ASCII whitespace. These are counted but not removed.

    Null text is treated as empty, and texts are never truncated. Ids don't affect the result and
    may be null or duplicated; a duplicate row counts as another occurrence of its text. Other
    columns are ignored. Empty input returns an empty result.
    """
    text_bytes = F.expr("binary(nvl(string(text), '')) AS text")
    texts = docs.select(*key_columns(), "doc_id", text_bytes)
    ranges = _repeated_ranges(
        texts.drop("doc_id"), Anchoring.widest(length), bucket_bytes
    )
    deduped = arrow_udf(cut_out, _DEDUP_RESULT_SCHEMA).asNondeterministic()(
        "text", "ranges"
    )
    joined = shuffle_join(texts, ranges, DOCUMENT_KEY, "left")
    count_exprs = {"n_bytes": "bigint(length(text))"}
    if passage_words:
        passages = _repeated_passages(texts, passage_words, bucket_bytes)
        joined = shuffle_join(
            joined,
            passages.withColumnRenamed("ranges", "passages"),
            DOCUMENT_KEY,
            "left",
        )
        count_exprs["n_passage_words"] = f"nvl({_WORDS_IN_PASSAGES_SQL}, 0)"
    output_cols = {name: F.expr(expr) for name, expr in count_exprs.items()} | {
        "remains": deduped
    }
    return joined.withColumns(output_cols).select("doc_id", *count_exprs, "remains.*")


@releases_scratch
def _repeated_passages(texts: DataFrame, words: int, bucket_bytes: int) -> DataFrame:
    """Return each document's word-code ``ranges`` covered by a repeated run of ``words`` words."""
    encoded = store(
        texts.select(
            *DOCUMENT_KEY,
            apply_arrow_udf(word_codes, "binary", col("text")).alias("text"),
        )
    )
    return _repeated_ranges(encoded, Anchoring.widest(words * WORD_BYTES), bucket_bytes)


@releases_scratch
def _repeated_ranges(
    texts: DataFrame, anchoring: Anchoring, bucket_bytes: int
) -> DataFrame:
    """Return the possibly overlapping ``ranges`` to remove for each document that has any."""
    pass_results = [store(_find_candidate_pieces(texts, anchoring))]
    while True:
        pass_results.append(
            store(
                _partition_and_sort(
                    pass_results[-1].filter("anchor IS NOT NULL"),
                    anchoring,
                    bucket_bytes,
                )
            )
        )
        if anchoring.width == 1:
            break
        anchoring = anchoring.narrower()
    # Only the first and last full-length strings of each bucket are still unresolved.
    boundary_matches = (
        pass_results[-1]
        .filter("anchor IS NOT NULL")
        .withColumn("buckets", count("*").over(Window.partitionBy("bytes")))
        .filter("buckets > 1")
    )
    range_dfs = [
        boundary_matches,
        *(result.filter("anchor IS NULL") for result in pass_results),
    ]
    return store(
        reduce(
            DataFrame.union, (df.select("document", "start", "end") for df in range_dfs)
        )
        .groupBy("document.rank", "document.text_hash")
        .agg(F.expr("sort_array(collect_set(array(start, end))) AS ranges"))
    )


def _find_candidate_pieces(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the pieces whose prefix (``lead``) may occur more than once.

    Finding the others needs no join on the prefix: a unique prefix's only row holds its location.
    """
    location_aggs = (
        F.min(name).alias(name) for name in (*DOCUMENT_KEY, "piece", "pieces")
    )
    unique_pieces = store(
        texts.select(
            *DOCUMENT_KEY,
            inline(apply_arrow_udf(anchoring.leads, _LEADS_SCHEMA, col("text"))),
        )
        .groupBy("lead")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
        .groupBy(*DOCUMENT_KEY, "pieces")
        .agg(collect_list("piece").alias("lone"))
    )
    return (
        shuffle_join(
            texts.filter(F.length("text") >= anchoring.length),
            unique_pieces,
            DOCUMENT_KEY,
            "left",
        )
        .filter("lone IS NULL OR size(lone) < pieces")
        .select(struct(*DOCUMENT_KEY).alias("document"), "text", "lone")
        .mapInArrow(anchoring.pieces, _RANGES_SCHEMA)
    )


def _partition_and_sort(
    pieces: DataFrame, anchoring: Anchoring, bucket_bytes: int
) -> DataFrame:
    """Range-partition pieces by prefix and sort each bucket."""
    total_bytes = pieces.selectExpr("nvl(sum(end - start), 0)").first()[0]
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        get_shuffle_partitions(pieces.sparkSession),
    )
    prefix = F.expr(f"substring(bytes, int(anchor - start) + 1, {anchoring.lead})")
    partitioned = pieces.repartitionByRange(n_buckets, prefix, "document", "start")
    return partitioned.mapInArrow(anchoring.sort_bucket, _RANGES_SCHEMA)
