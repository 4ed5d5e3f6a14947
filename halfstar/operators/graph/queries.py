"""Graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.graph.components import connected_components
from halfstar.operators.graph.core import find_k_core
from halfstar.operators.graph.walk import random_walk_with_restart
from halfstar.sources.datasets import load_train
from halfstar.sources.queries import delivered_ratings, sheet_ratings


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core in which every user has at least twenty movies and every movie at least five users."""
    return find_k_core(load_train(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each user and movie. Scores are not comparable across components."""
    return connected_components(load_train(spark, data_dir))


def sheet_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies for the rating sheet's user by a random walk with restart over the likes in the delivered files."""
    return random_walk_with_restart(
        delivered_ratings(spark, data_dir), sheet_ratings(spark, data_dir)
    )
