"""Connected components by randomized contraction, which takes O(log n) passes regardless of graph diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import (
    IterationMaterializer,
    materialize,
    materialize_if_large,
    scratch_scope,
)

# Two passes with the same node ordering contract a star of any size. Long chains need new orderings.
PASSES_PER_ORDERING = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for the edges (one, other). A label is a node of the component; isolated nodes are omitted.

    Each pass labels every node with its lowest-hash neighbour (itself included) and merges nodes with the same
    label. That removes a constant fraction of the nodes on average, and repeats until no edges remain.
    """
    with scratch_scope(edges.sparkSession) as materialize_result:
        materializer = IterationMaterializer()
        mappings = []
        edges = materializer.advance(_normalize_edges(edges))
        while not edges.isEmpty():
            neighbours = edges.selectExpr(
                "stack(4, one, one, one, other, other, one, other, other) AS (node, member)"
            )
            label = F.min_by(
                "member",
                F.xxhash64(F.lit(len(mappings) // PASSES_PER_ORDERING), "member"),
            )
            mapping = materialize(neighbours.groupBy("node").agg(label.alias("label")))
            mappings.append(mapping)
            relabelled = relabel_nodes(
                relabel_nodes(edges, "one", mapping),
                KeyDistribution(edges, "other"),
                mapping,
            )
            edges = materializer.advance(_normalize_edges(relabelled))
        labels = mappings.pop() if mappings else edges.toDF("node", "label")
        for mapping in reversed(mappings):
            labels = relabel_nodes(mapping, "label", materialize_if_large(labels))
        return materialize_result(labels)


def relabel_nodes(
    df: DataFrame, on: str | KeyDistribution, labels: DataFrame
) -> DataFrame:
    """Replace the nodes in one column with their labels, leaving unlabelled nodes unchanged."""
    column = on if isinstance(on, str) else on.keys[0]
    labelled = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), on
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("one <> other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return ordered.distinct()
