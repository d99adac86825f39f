"""Mine (anchor, positive, hard negative) triplets for contrastive training.

1. Exact search finds each anchor's *positives*: its top-scoring rows with the same label.
2. Each positive defines a score *window* just below its own score.
3. Each task builds a minimum spanning tree over a block of anchors and traverses it with a shard of
   rows. Scores at a parent bound those at its children, so a row is rescored only where its bounds
   overlap a window (see ``kernels.anchor_trees``). The per-shard results are then merged.

The result is exact. The closer the anchors are to each other, the fewer rows need scoring.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from aerocohort.llm.corpus import store
from aerocohort.llm.kernels.anchor_trees import mine_shard
from aerocohort.llm.vector_search import ThresholdSearch
from aerocohort.llm.vectors import (
    BLOCK_COMPONENTS,
    top_k_per_group,
    apply_to_query_blocks,
    quantise_embeddings,
)
from aerocohort.sources.workspace import releases_scratch

_CANDIDATE_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative has a different label and scores between ``percent`` and 100 percent of the
    positive's score. Rows that score higher are excluded because they are likely mislabelled.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    scale: int = 256
    block_components: int = BLOCK_COMPONENTS

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                f"{self} needs counts of at least 1 and a percentage from 0 to 100"
            )

    @releases_scratch
    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for rows matching ``is_anchor``, a predicate on ``vec_id`` and ``label``.

        Each triplet has ``anchor_id``, ``positive_id``, a one-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``. Ranking is by descending score, then ascending
        id. If fewer rows qualify than requested, all are returned. A positive that scores below 0
        has no negatives unless ``percent`` is 100.

        Unlabelled rows are excluded. See :func:`~aerocohort.llm.vectors.quantise_embeddings` for
        the handling of other nulls, duplicate rows and vectors of any length. Other columns are
        ignored. Empty input returns an empty result.
        """
        vectors = store(quantise_embeddings(embeddings, "label", scale=self.scale))
        anchors = vectors.filter(is_anchor)
        candidates = apply_to_query_blocks(
            store(anchors.join(self._windows(anchors, vectors), "vec_id")),
            vectors,
            partial(mine_shard, self.negatives),
            _CANDIDATE_SCHEMA,
            block_components=self.block_components,
        )
        return store(
            top_k_per_group(
                candidates, ["anchor_id", "positive_id"], self.negatives
            ).selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )

    def _windows(self, anchors: DataFrame, vectors: DataFrame) -> DataFrame:
        """Collect (positive, floor, ceiling) score ``windows`` for each anchor that has any."""
        search = ThresholdSearch(self.positives, self.block_components)
        floor_expr = (
            f"bigint(ceil(CAST(score AS decimal(19)) * {self.percent} / 100)) AS floor"
        )
        return (
            search.top(anchors, vectors, within="label")
            .selectExpr(
                "query_id", "vec_id AS positive_id", floor_expr, "score AS ceiling"
            )
            .filter("floor <= ceiling")
            .groupBy(col("query_id").alias("vec_id"))
            .agg(expr("collect_list(struct(positive_id, floor, ceiling)) AS windows"))
        )
