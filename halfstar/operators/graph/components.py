"""Connected components of the user-item rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.plans.components import find_connected_components, relabel_nodes
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return (entity, entity_id, component_id, n_users, n_items). A component's id is its smallest user id."""
    # Represent each item by the smallest user id that rated it, which reduces the graph to user nodes only.
    item_nodes = materialize(
        ratings.groupBy("item_id").agg(F.min("user_id").alias("node"))
    )
    labels = find_connected_components(
        lookup_join(ratings, item_nodes, "item_id").selectExpr(
            "user_id AS one", "node AS other"
        )
    )

    users = ratings.selectExpr(
        "'user' AS entity", "user_id AS entity_id", "user_id AS node"
    ).distinct()
    items = item_nodes.selectExpr("'item' AS entity", "item_id AS entity_id", "node")
    labeled_nodes = materialize(relabel_nodes(users.unionByName(items), "node", labels))
    components = labeled_nodes.groupBy("node").agg(
        F.expr("min(entity_id) FILTER (WHERE entity = 'user')").alias("component_id"),
        F.expr("count_if(entity = 'user')").alias("n_users"),
        F.expr("count_if(entity = 'item')").alias("n_items"),
    )
    return lookup_join(labeled_nodes, components, "node").drop("node")
