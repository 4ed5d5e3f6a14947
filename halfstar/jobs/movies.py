"""Movie catalog jobs: merge duplicate entries and write the blank rating sheet for new users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import filter_valid_ratings
from halfstar.operators.movies.merging import (
    build_canonical_id_map,
    apply_canonical_ids,
)
from halfstar.operators.movies.starters import N_STARTER_MOVIES, select_starter_movies
from halfstar.operators.statistics.means import merge_totals, totals
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.datasets import read_table
from halfstar.sources.sheets import format_unrated_line
from halfstar.sources.versioned import VersionedFolder


def run_catalog_merge(
    spark: SparkSession, catalog_path: str, ratings_path: str, output_path: str
) -> DataFrame:
    """Deduplicate the catalog by title and publish the `movies`, `ratings` and `id_map` tables as one version.

    Returns the id map with each entry's original rating count, and the rating count and mean of its merged group.
    """
    movies = read_table(spark, catalog_path, "movies")
    ratings = read_table(spark, ratings_path, "ratings")
    valid_ratings = filter_valid_ratings(ratings)
    with scratch_scope(spark) as keep:
        id_map = materialize(build_canonical_id_map(movies))
        VersionedFolder(spark, output_path).replace(
            movies=id_map.filter("item_id = canonical_id").selectExpr(
                "item_id", "canonical_title AS title"
            ),
            ratings=apply_canonical_ids(valid_ratings, id_map),
            id_map=id_map.select("item_id", "canonical_id"),
        )
        item_totals = materialize(
            id_map.join(totals(valid_ratings, "item_id"), "item_id", "left")
        )
        group_stats = merge_totals(item_totals, "canonical_id").selectExpr(
            "canonical_id", "n_ratings AS n_after", "mean_rating"
        )
        item_counts = item_totals.select(
            *id_map.columns, F.zeroifnull("n_ratings").alias("n_before")
        )
        return keep(
            lookup_join(item_counts, group_stats, "canonical_id").select(
                *item_counts.columns, "n_after", "mean_rating"
            )
        )


def run_starter_sheet(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    sheet_path: str,
    k: int = N_STARTER_MOVIES,
) -> DataFrame:
    """Write a blank rating sheet for the full catalog and return the `k` starter movies listed first.

    The sheet consists of the part files in `sheet_path`, in filename order. The directory must not already exist.
    """
    movies = read_table(spark, catalog_path, "movies")
    starters = select_starter_movies(
        filter_valid_ratings(read_table(spark, ratings_path, "ratings")), movies, k
    )
    lines = lookup_join(movies, starters.select("item_id", "rank"), "item_id").orderBy(
        F.asc_nulls_last("rank"), "item_id"
    )
    lines.select(format_unrated_line()).write.text(sheet_path)
    return starters
