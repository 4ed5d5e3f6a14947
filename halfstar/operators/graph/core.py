"""The k-core of the rating graph: the largest subgraph in which every node meets a minimum degree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_entities
from halfstar.functions.validity import PAIR_KEYS
from halfstar.plans.clustering import cluster_by_keys, filter_by_keys
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import IterationMaterializer, materialize, scratch_scope

_NODE_KEYS = ["entity", "entity_id"]


def find_k_core(
    ratings: DataFrame, min_items: int = 20, min_users: int = 5
) -> DataFrame:
    """Return (entity, entity_id, n_links) for the core with at least `min_items` per user and `min_users` per item.

    Nodes below their minimum degree are removed iteratively. While a step removes many edges, the edge table is
    rewritten in full. After that, each step reads only the edges of removed nodes and rewrites only the degrees
    that have changed, so a long cascade of removals stays cheap regardless of the size of the core.
    """
    is_below_min_degree = F.col("n_links") < F.when(
        F.col("entity") == "user", min_items
    ).otherwise(min_users)
    edge_materializer = IterationMaterializer()
    node_materializer = IterationMaterializer()
    edges = edge_materializer.advance(ratings.select(*PAIR_KEYS).distinct())
    while True:
        degrees = (
            edges.select(explode_entities())
            .groupBy(*_NODE_KEYS)
            .agg(F.count("*").alias("n_links"))
        )
        nodes = node_materializer.advance(degrees)
        total_degree, degree_to_remove = nodes.agg(
            F.sum("n_links"), F.sum(F.when(is_below_min_degree, F.col("n_links")))
        ).first()
        if not degree_to_remove:
            return nodes
        with scratch_scope(ratings.sparkSession):
            is_bulk_removal = degree_to_remove > total_degree / 50
            candidates = (
                nodes
                if is_bulk_removal
                else _peel(edges, nodes, is_below_min_degree, budget=total_degree)
            )
            edges = edge_materializer.advance(
                _drop_incident_edges(edges, candidates.filter(is_below_min_degree))
            )


def _peel(
    edges: DataFrame, nodes: DataFrame, is_below_min_degree: Column, budget: int
) -> DataFrame:
    """Return the nodes that are below their minimum degree or lose edges during peeling, with updated `n_links`.

    Stops when no more nodes need removing, or after writing `budget` rows, when a full recomputation is cheaper.
    """
    adjacency = lookup_join(
        edges.select(*PAIR_KEYS, explode_entities()), nodes, _NODE_KEYS
    ).selectExpr(
        "if(entity = 'user', 'item', 'user') AS entity",
        "if(entity = 'user', item_id, user_id) AS entity_id",
        "struct(entity, entity_id, n_links AS n_at_first) AS partner",
    )
    adjacency = materialize(cluster_by_keys(adjacency, _NODE_KEYS))
    materializer = IterationMaterializer()
    changed = nodes.filter(is_below_min_degree).selectExpr(
        *_NODE_KEYS, "n_links AS n_at_first", "n_links", "false AS has_left"
    )
    while True:
        changed = materializer.advance(changed)
        should_remove = is_below_min_degree & ~F.col("has_left")
        n_changed, n_to_remove = changed.agg(
            F.count("*"), F.count_if(should_remove)
        ).first()
        budget -= n_changed
        if not n_to_remove or budget < 0:
            return changed
        neighbors = filter_by_keys(
            adjacency, changed.filter(should_remove).select(*_NODE_KEYS)
        ).select("partner.*")
        decrements = changed.select(
            *neighbors.columns,
            F.expr("n_at_first - n_links AS n_lost"),
            is_below_min_degree.alias("left")
        )
        changed = (
            decrements.union(neighbors.selectExpr("*", "1L", "false"))
            .groupBy(*neighbors.columns)
            .agg(
                F.expr("n_at_first - sum(n_lost) AS n_links"),
                F.bool_or("left").alias("has_left"),
            )
        )


def _drop_incident_edges(edges: DataFrame, removed_nodes: DataFrame) -> DataFrame:
    remaining = edges
    for entity, key in zip(("user", "item"), PAIR_KEYS, strict=True):
        removed_ids = removed_nodes.filter(F.col("entity") == entity).select(
            F.col("entity_id").alias(key)
        )
        remaining = lookup_join(
            remaining, removed_ids, KeyDistribution(edges, key), "left_anti"
        )
    return remaining.select(*PAIR_KEYS)
