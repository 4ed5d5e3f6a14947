"""Statistics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.statistics import means, measurements, popularity, sketches
from halfstar.sources.datasets import load, load_train


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all stored ratings."""
    return means.totals(load_train(spark, data_dir)).selectExpr(
        "mean_rating AS global_mean"
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each user."""
    return means.totals(load_train(spark, data_dir), "user_id").drop("rating_sum")


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each movie, with its catalog title if available."""
    item_totals = means.totals(load_train(spark, data_dir), "item_id")
    with_titles = item_totals.join(load(spark, data_dir, "movies"), "item_id", "left")
    return with_titles.select("item_id", "title", "n_ratings", "mean_rating")


def near_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies whose mean differs from the global mean by less than half a star."""
    return means.find_entities_near_global_mean(load_train(spark, data_dir))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of user and movie means, and the share of each that is close to the global mean."""
    return means.profile(load_train(spark, data_dir))


def monthly_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating profile for each month, to help detect drift."""
    return means.profile_by_month(load_train(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count for each rated movie."""
    return popularity.count_per_item(load_train(spark, data_dir))


def item_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the per-movie rating counts. The maximum count is used to scale popularity damping."""
    return popularity.summarize_counts(load_train(spark, data_dir))


def item_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies from most to least popular."""
    return popularity.compute_popularity_curve(load_train(spark, data_dir))


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations by evaluation run and prediction method."""
    return measurements.summarize_durations(
        load(spark, data_dir, "method_timings"), ["run_id", "method_name"]
    )


def timing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the baseline method's mean duration to the global mean method's, per evaluation run."""
    return measurements.compute_duration_ratio(
        load(spark, data_dir, "method_timings"), ["run_id"]
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's rating count with its estimated distinct raters. A large gap suggests repeat ratings."""
    return sketches.estimate_distinct_raters(load_train(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the mean ratings and rating counts for users and movies."""
    return sketches.estimate_profile_quantiles(load_train(spark, data_dir))


def approx_most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each account for roughly 0.2% or more of all ratings."""
    return sketches.most_rated(load_train(spark, data_dir))
