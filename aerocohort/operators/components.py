"""Connected components of a graph represented as an edge list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocohort.kernels.components import label_nodes
from aerocohort.operators.joins import skew_join
from aerocohort.sources.workspace import materialise, releases_scratch

# Target number of edges per task. Labelling this many takes about 30 MB of memory.
LINKS_PER_TASK = 250_000


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` to each node of a materialised (``node``, ``other_node``) edge list.

    Each iteration contracts the nodes connected within a partition, then continues with the edges
    implied by nodes labelled differently across partitions. Range partitioning co-locates
    neighbouring nodes, so even long chains converge in a few iterations. A component's ID is its
    smallest node ID. The result is materialised.
    """
    mappings = []
    while (num_partitions := math.ceil(links.count() / LINKS_PER_TASK)) > 1:
        labels = _labels(links.repartitionByRange(num_partitions, "node", "other_node"))
        mapping = materialise(
            labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        mappings.append(mapping)
        links = materialise(_between(labels.toDF("node", "other_node"), mapping))
    components = _labels(links.coalesce(1))
    for prev_mapping in reversed(mappings):
        joined_df = skew_join(
            prev_mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialise(
            joined_df.selectExpr("node", "nvl(final, component) AS component")
        )
    return components


def _labels(links: DataFrame) -> DataFrame:
    return materialise(links.mapInArrow(label_nodes, "node bigint, component bigint"))


def _between(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the edges between distinct contracted nodes.

    The input has one edge per node and partition, linking the node to its local label.
    """
    return (
        skew_join(links, mapping.toDF("other_node", "other_component"), ["other_node"])
        .join(mapping, "node")
        .filter("component != other_component")
        .selectExpr(
            "least(component, other_component) AS node",
            "greatest(component, other_component) AS other_node",
        )
        .distinct()
    )
