"""Similarity queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from halfstar.operators.similarity.neighbours import find_approx_neighbours
from halfstar.operators.similarity.rules import mine_association_rules
from halfstar.operators.similarity.users import recommend_from_neighbours
from halfstar.sources.datasets import load, load_train
from halfstar.sources.queries import delivered_ratings, sheet_ratings


def recommend_from_taste_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies to the sheet's owner, based on the 50 most similar users in the delivered files."""
    return recommend_from_neighbours(
        delivered_ratings(spark, data_dir), sheet_ratings(spark, data_dir)
    )


def approx_taste_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each user who has rated at least 20 movies."""
    return find_approx_neighbours(load_train(spark, data_dir))


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with confidence and lift."""
    rules = mine_association_rules(load_train(spark, data_dir))
    return rules.withColumn(
        "given_items", F.array_join(F.col("given_items").cast("array<string>"), ",")
    )
