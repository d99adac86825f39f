"""Exact maximum inner product search using Fagin's threshold algorithm.

Candidates are split into shards of bounded size. Each task sorts its shard by every dimension and
scans the sorted lists for a block of queries, until the upper bound on unseen scores falls below a
query's k-th best score (see ``kernels.threshold``). The per-shard results are then merged.

The search terminates early if vectors differ in norm, have few dimensions or have a few dominant
ones. With equal norms and many equally important dimensions, it scores nearly every candidate and
costs as much as a matrix multiplication.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from aerocohort.llm.kernels.threshold import search_shard
from aerocohort.llm.vectors import (
    BLOCK_COMPONENTS,
    top_k_per_group,
    apply_to_query_blocks,
)


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds the top ``count`` candidates per query.

    A task holds ``block_components`` vector components each for queries and for candidates.
    """

    count: int = 5
    block_components: int = BLOCK_COMPONENTS

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"count must be at least 1, not {self.count}")

    def top(
        self, queries: DataFrame, candidates: DataFrame, within: str | None = None
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the top matches.

        Both inputs must be stored results of :func:`~aerocohort.llm.vectors.quantise_embeddings`,
        which handles nulls, duplicate rows and vectors of any length. A query never matches its own
        id. If ``within`` is set, it only matches candidates with the same value in that column.
        Ties are broken by the smaller id. A query with fewer than ``count`` candidates returns all
        of them. Other columns are ignored. If either input is empty, the result is empty.
        """
        select_exprs = [
            "vec_id",
            "vector",
            *([f"`{within}` AS scope"] if within else []),
        ]
        shard_results = apply_to_query_blocks(
            queries.selectExpr(*select_exprs),
            candidates.selectExpr(*select_exprs),
            partial(search_shard, self.count),
            "query_id bigint, vec_id bigint, score bigint",
            ["scope"] if within else [],
            self.block_components,
        )
        ranked = top_k_per_group(shard_results, ["query_id"], self.count)
        return ranked.select("query_id", "rank", "vec_id", "score")
