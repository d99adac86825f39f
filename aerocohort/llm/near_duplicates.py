"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no more work.
2. Nodes whose signatures match in a band share a bucket. Each bucket is assigned to its most
   connected node, and that node's buckets go to the highest-ranked *leader* of any of their members.
   This merges the many buckets of texts from one template into a single *candidate group*.
3. Each group is partitioned into blocks of bounded size, with the leader replicated to each. A task
   compares the leader's set with the others, and compares those pairwise only where exact length and
   prefix (rarest-shingle) filters allow a match. It emits only the edges that merge components.
4. In a multi-block group, *unmatched* nodes, those not yet connected to the leader, also probe the
   other blocks. Any two similar sets that share a bucket therefore end up in the same component.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from aerocohort.llm.corpus import (
    DOCUMENT_KEY,
    key_columns,
    wrap_with_key,
    apply_arrow_udf,
    store,
    with_udf_columns,
)
from aerocohort.llm.kernels.minhash import CirculantMinHash, link_block, shingle_lists
from aerocohort.operators.components import connected_components
from aerocohort.operators.joins import LookupTable, skew_join, shuffle_join
from aerocohort.sources.workspace import releases_scratch

# Fixed cost per set, added to its shingle count. This limits the number of tiny sets in a block.
SET_OVERHEAD = 100

# Minimum blocks per group at which count-based pruning of unmatched nodes is worth its cost.
HOT_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose ``words``-word shingle sets have Jaccard similarity >= ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shorter text is a single shingle.
    With 48 bands of 6 rows, the false negative rate is one in two million for pairs at exactly 80%
    and one in seven billion at 85%. A block holds about ``block_shingles`` shingles.
    """

    words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 6
    seed: int = 0
    block_shingles: int = 250_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        Texts are never truncated. Null texts and texts without words match nothing.
        Null ids sort last, so such a row is kept only if no document in its component has an id.
        Different texts with the same id are ordered by text hash. Duplicate rows count as one
        document and get the same result. Other columns are ignored. Empty input gives empty output.
        """
        return self._grouped(docs).select(
            "doc_id", "n_shingles", "component_id", "kept"
        )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per document kept by :meth:`groups`, preserving all columns."""
        duplicate_keys = store(
            self._grouped(docs).filter("NOT kept").select(*DOCUMENT_KEY)
        )
        retained_docs = shuffle_join(
            wrap_with_key(docs), duplicate_keys, DOCUMENT_KEY, "left_anti"
        )
        return retained_docs.dropDuplicates(DOCUMENT_KEY).select("row.*")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*key_columns(), "doc_id", "text")
        hasher = CirculantMinHash(self.words, self.bands, self.rows, self.seed)
        summary_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
        summaries = store(
            with_udf_columns(texts, hasher.summarise, summary_schema).drop("text")
        )
        doc_key = struct(*DOCUMENT_KEY, "doc_id")
        nodes = store(
            summaries.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min(doc_key).alias("first"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        node_components = self._placed(nodes, texts)
        canonical_docs = node_components.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        canonical_by_digest = skew_join(
            node_components, canonical_docs, ["component"]
        ).select("digest", "keeper")
        canonical_key = coalesce("keeper", doc_key)
        return skew_join(
            summaries.drop("buckets"), canonical_by_digest, ["digest"], "left"
        ).withColumns(
            {"component_id": canonical_key["doc_id"], "kept": canonical_key == doc_key}
        )

    @releases_scratch
    def _placed(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``digest``, ``first`` document and connected ``component`` of every node."""
        candidate_groups = self._circles(nodes)
        candidate_keys = (
            nodes.join(candidate_groups, "node", "left_semi")
            .select("node", "first.*")
            .drop("doc_id")
        )
        shingles = apply_arrow_udf(partial(shingle_lists, self.words), "array<bigint>")
        shingle_sets = store(
            shuffle_join(texts, candidate_keys, DOCUMENT_KEY)
            .dropDuplicates(DOCUMENT_KEY)
            .select("node", shingles.alias("shingles"))
        )
        return store(
            nodes.join(
                self._components(candidate_groups, shingle_sets), "node", "left"
            ).selectExpr("digest", "first", "nvl(component, node) AS component")
        )

    @releases_scratch
    def _circles(self, nodes: DataFrame) -> DataFrame:
        """Build candidate groups: one row per ``leader`` and ``node``, with its ``n_shingles``."""
        postings = nodes.select(
            "node", "n_shingles", explode("buckets").alias("bucket")
        )
        shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
        ranked = store(
            skew_join(postings, shared_buckets, ["bucket"])
            .groupBy("node", "n_shingles")
            .agg(
                F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
            )
            .select("node", "n_shingles", "company", explode("buckets").alias("bucket"))
        )
        bucket_leader_sql = "max(struct(company, node, n_shingles)) AS best"
        node_leaders = store(
            skew_join(
                ranked,
                ranked.groupBy("bucket").agg(expr(bucket_leader_sql)),
                ["bucket"],
            )
            .groupBy("node", "n_shingles")
            .agg(collect_set("best").alias("all"))
            .selectExpr(
                "* EXCEPT (all)", "array_max(all) AS best", "explode(all.node) AS first"
            )
        )
        group_leaders = node_leaders.groupBy("first").agg(F.max("best").alias("head"))
        node_and_leader_sql = "inline(array(struct(node, n_shingles), struct(head.node, head.n_shingles)))"
        assignments = skew_join(node_leaders.drop("best"), group_leaders, ["first"])
        return store(
            assignments.selectExpr(
                "head.node AS leader", node_and_leader_sql
            ).distinct()
        )

    def _components(
        self, candidate_groups: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        large_groups = LookupTable.store(
            self._blocks_needed(candidate_groups, "blocks").filter("blocks > 1")
        )
        hashed_block_sql = "array(pmod(xxhash64(leader, node), blocks))"
        blocks_sql = f"explode(IF(node = leader, sequence(0, blocks - 1), {hashed_block_sql})) AS block"
        members = (
            large_groups.attach(candidate_groups, ["leader"])
            .fillna({"blocks": 1})
            .selectExpr("*", blocks_sql)
        )
        roles = ("true AS probes", "true AS hosts")
        singletons = members.selectExpr("*", "0L AS visit", "node AS component", *roles)
        components = connected_components(self._links(singletons, shingle_sets))
        if not large_groups.size_bytes:
            return components

        leader_components = components.toDF("leader", "home")
        leader_lookup = LookupTable.store(
            large_groups.attach(leader_components, ["leader"], "left_semi")
        )
        members = store(
            leader_lookup.attach(members.filter("blocks > 1"), ["leader"])
            .join(components, "node", "left")
            .withColumn(
                "component", expr("IF(component = home, leader, nvl(component, node))")
            )
        )
        unmatched = self._hopeful_strays(members, shingle_sets)
        probe_batch_counts = LookupTable.store(self._blocks_needed(unmatched, "visits"))
        if not probe_batch_counts.size_bytes:
            return components
        build_side = probe_batch_counts.attach(members, ["leader"], "inner").selectExpr(
            "*",
            "explode(sequence(0, visits - 1)) AS visit",
            "false AS probes",
            "true AS hosts",
        )
        probe_side = probe_batch_counts.attach(unmatched, ["leader"]).selectExpr(
            "* EXCEPT (block)",
            "explode(array_remove(sequence(0, blocks - 1), block)) AS block",
            "pmod(xxhash64(node), visits) AS visit",
            "true AS probes",
            "false AS hosts",
        )
        cross_block_edges = self._links(
            build_side.unionByName(probe_side), shingle_sets
        )
        return connected_components(
            components.toDF("node", "other_node").union(cross_block_edges)
        )

    def _blocks_needed(self, members: DataFrame, output_col: str) -> DataFrame:
        """Compute the number of blocks needed for the given members of each candidate group."""
        block_count_sql = f"ceil(sum(n_shingles + {SET_OVERHEAD}) / {self.block_shingles}) AS {output_col}"
        return members.groupBy("leader").agg(expr(block_count_sql))

    def _hopeful_strays(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return members not connected to their leader, pruning those that cannot have a match.

        A shingle unique to one member of a hot group cannot be in any intersection. If the member's
        other shingles cannot reach the threshold even against the group's smallest set, it needs no
        comparison. This avoids pairwise comparison of many texts that only share a template.
        """
        hot_members = members.filter(f"blocks >= {HOT_BUCKET_BLOCKS}")
        unmatched = members.filter("component != leader")
        if hot_members.isEmpty():
            return unmatched
        unshared_counts = (
            shingle_sets.join(hot_members, "node", "left_semi")
            .select("node", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("unshared"))
        )
        min_set_sizes = hot_members.groupBy("leader").agg(
            F.min("n_shingles").alias("smallest")
        )
        cannot_match_sql = (
            f"100 * (n_shingles - unshared) < {self.percent} * (smallest + unshared)"
        )
        return store(
            skew_join(unmatched, min_set_sizes, ["leader"], "left")
            .join(unshared_counts, "node", "left")
            .filter(f"({cannot_match_sql}) IS NOT TRUE")
            .select(*members.columns)
        )

    def _links(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Find edges by comparing full shingle sets in each block and probe batch (``visit``)."""
        threshold_percent = self.percent
        group_keys = ["leader", "block", "visit"]

        def find_edges(block: pa.Table) -> pa.Table:
            return link_block(threshold_percent, block)

        roles = ("probes", "hosts", "node = leader AS leads")
        block_members = members.selectExpr(*group_keys, "node", "component", *roles)
        return store(
            skew_join(block_members, shingle_sets, ["node"])
            .groupBy(*group_keys)
            .applyInArrow(find_edges, "node bigint, other_node bigint")
        )
