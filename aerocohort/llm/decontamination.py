"""Detect benchmark contamination in training documents, including edited or reworded copies.

1. Count how often each benchmark word occurs in the corpus. *Seeds* are the benchmark n-grams that
   are unlikely to occur by chance given those word frequencies, so even a heavily copied item keeps
   its seeds. Some seeds are skip-grams, so a copy need not match three consecutive words.
2. Ship the items to the tasks in blocks of bounded size. Each task joins the n-grams of its texts
   to the block's seeds. No text is shuffled, and no item or seed can become a hot key.
3. Align the passage around each hit with the item using word-level Smith-Waterman.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lead,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from aerocohort.llm.corpus import (
    DOCUMENT_KEY,
    key_columns,
    wrap_with_key,
    apply_arrow_udf,
    store,
    sanitize_text,
)
from aerocohort.llm.kernels.alignment import (
    MATCH,
    BenchmarkIndex,
    WordCounter,
    seed_shapes,
    word_lists,
)
from aerocohort.operators.joins import LookupTable, skew_join
from aerocohort.sources.workspace import releases_scratch

# Smoothing term added to the corpus word count, so that words can be rare even in a tiny corpus.
UNSEEN_WORDS = 100_000

_ALIGNMENT_SCHEMA = "item_id bigint, item_words bigint, score bigint, first_word bigint, end_word bigint"


@dataclass(frozen=True)
class Decontaminator:
    """Finds copies of benchmark items, with configurable seed rarity and match thresholds.

    An n-gram of ``seed_words`` words is a seed if the product of their relative corpus frequencies
    is at most ``max_chance``. A seed applies to every item that contains it, however many there
    are (e.g. questions about the same passage). Each item also keeps its ``min_seeds`` rarest
    n-grams of each shape.

    An alignment scores +2 per matching word and -1 per edit. It counts as a copy if its score is
    equivalent to matching both ``min_similarity`` of the item and ``min_words`` words, or
    ``enough_words`` words, or the whole item. Each item block has about ``block_words`` words.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_seeds: int = 8
    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    block_words: int = 1_000_000

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per (document, item) pair where the document contains a copy of the item.

        Each row has ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity``
        (the score as a fraction of a verbatim copy's), and the zero-based passage span from
        ``first_word`` to ``end_word`` (exclusive). Ties go to the earliest passage. Words are
        case-insensitive runs of letters and digits, and texts are never truncated.

        In either table, text that is null or shorter than a seed never matches. Null ids are
        preserved, duplicate rows count once, and other columns are ignored. If either table is
        empty, the result is empty.
        """
        return self._matches(docs, benchmark).distinct().drop(*DOCUMENT_KEY)

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, with all columns unchanged."""
        contaminated = LookupTable.store(
            self._matches(docs, benchmark).select(*DOCUMENT_KEY).distinct()
        )
        return contaminated.attach(
            wrap_with_key(docs), DOCUMENT_KEY, "left_anti"
        ).select("row.*")

    @releases_scratch
    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        seeded_items = self._seeded_items(docs, benchmark)
        num_blocks = self._blocks(
            seeded_items.selectExpr("nvl(sum(size(words)), 0)").first()[0]
        )
        texts = docs.select(*key_columns(), "doc_id", sanitize_text().alias("text"))
        schema = StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(_ALIGNMENT_SCHEMA)]
        )
        block_matches = []
        for block in range(num_blocks):
            block_items = seeded_items.filter(
                f"pmod(xxhash64(item), {num_blocks}) = {block}"
            ).toArrow()
            alignments = texts.mapInArrow(
                BenchmarkIndex(block_items, self.seed_words).find, schema
            )
            block_matches.append(store(self._copies(alignments)))
        return store(reduce(DataFrame.union, block_matches))

    def _blocks(self, num_words: int) -> int:
        """Return the number of blocks needed for ``num_words``. Each block costs a corpus scan."""
        return max(math.ceil(num_words / self.block_words), 1)

    @releases_scratch
    def _seeded_items(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``item_id``, ``words`` and ``seeds`` for each distinct ``item`` that has seeds."""
        words = apply_arrow_udf(word_lists, "array<bigint>").alias("words")
        items = store(
            benchmark.select(col("item_id").cast("bigint"), words)
            .distinct()
            .withColumn("item", monotonically_increasing_id())
        )
        word_positions = items.select(
            "item", posexplode("words").alias("place", "word")
        )
        log_freqs = self._log_shares(docs, word_positions.select("word").distinct())
        return store(items.join(self._seeds(word_positions, log_freqs), "item"))

    def _log_shares(self, docs: DataFrame, vocab: DataFrame) -> DataFrame:
        """Return the log relative frequency of each distinct ``vocab`` word found in the corpus."""
        texts = docs.select(sanitize_text().alias("text"))
        num_blocks = self._blocks(vocab.count())
        block_counts = []
        for block in range(num_blocks):
            block_vocab = (
                vocab.filter(f"pmod(word, {num_blocks}) = {block}")
                .toArrow()["word"]
                .to_numpy()
            )
            partial_counts = texts.mapInArrow(
                WordCounter(block_vocab).count, "word bigint, uses bigint"
            )
            block_counts.append(
                store(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
            )
        total_words = (
            block_counts[0].selectExpr("nvl(sum(uses), 0)").first()[0] + UNSEEN_WORDS
        )
        log_freq_expr = f"ln(uses / {total_words}) AS log_share"
        return reduce(DataFrame.union, block_counts).selectExpr("word", log_freq_expr)

    def _seeds(self, word_positions: DataFrame, log_freqs: DataFrame) -> DataFrame:
        """Select each item's ``seeds``, excluding n-grams with a word absent from the corpus."""
        position_window = Window.partitionBy("item").orderBy("place")
        rarity_window = Window.partitionBy("item", "shape").orderBy(
            "log_chance", "place"
        )
        log_probs = (
            sum(lead("log_share", offset).over(position_window) for offset in shape)
            for shape in seed_shapes(self.seed_words)
        )
        is_rare = f"log_chance <= {math.log(self.max_chance)}D"
        return (
            skew_join(word_positions, log_freqs, ["word"], "left")
            .select("item", "place", array(*log_probs).alias("log_chances"))
            .select(
                "item", "place", posexplode("log_chances").alias("shape", "log_chance")
            )
            .filter("log_chance IS NOT NULL")
            .withColumn("rarity", row_number().over(rarity_window))
            .filter(f"{is_rare} OR rarity <= {self.min_seeds}")
            .groupBy("item")
            .agg(collect_list(struct("place", "shape")).alias("seeds"))
        )

    def _copies(self, alignments: DataFrame) -> DataFrame:
        required_words = (
            f"greatest({self.min_similarity}D * item_words, {self.min_words})"
        )
        min_score = (
            f"{MATCH} * least({required_words}, {self.enough_words}, item_words)"
        )
        return alignments.filter(f"score >= {min_score}").selectExpr(
            *DOCUMENT_KEY,
            "doc_id",
            "item_id",
            "score",
            f"score / ({MATCH} * item_words) AS similarity",
            "first_word",
            "end_word",
        )
