"""Model and prediction queries over the tables in a data directory.

Without a `model_dir`, a saved model is session-scoped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scoring import round_score
from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.prediction.model import BaselineModel, with_deviations
from halfstar.operators.prediction.predictors import attach_method_features, prediction
from halfstar.operators.prediction.replay import predict_point_in_time
from halfstar.operators.prediction.store import ModelStore
from halfstar.operators.statistics.means import totals
from halfstar.plans.scratch import materialize_if_large, scratch_path
from halfstar.sources.datasets import load, load_train


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's deviation from the user mean, normalized by the mean's distance to the end of the scale."""
    train = load_train(spark, data_dir)
    user_stats = materialize_if_large(totals(train, "user_id"))
    return with_deviations(train, user_stats).select(
        *PAIR_KEYS, "rating", "user_mean", "deviation"
    )


def item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean normalized deviation from its raters' mean ratings."""
    item_stats = BaselineModel.fit(load_train(spark, data_dir)).items
    return item_stats.select(
        "item_id", "n_ratings", round_score("deviation").alias("deviation")
    )


def publish_baseline_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save the baseline model, then reload it and return its global, user and item rows."""
    store = ModelStore(spark, model_dir or scratch_path(spark, "model"))
    train = load_train(spark, data_dir)
    store.save(BaselineModel.fit_now(train), fitted_on=train)
    return store.load().as_one_table().withColumn("deviation", round_score("deviation"))


def refresh_baseline_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Apply rating updates to the saved model, refitting if the history changed. Return item stats before and after."""
    store = ModelStore(spark, model_dir or scratch_path(spark, "model"))
    train = load_train(spark, data_dir)
    store.refresh(train, load(spark, data_dir, "rating_changes"), refit_if_changed=True)
    before = store.load(as_fitted=True).items.alias("before")
    after = store.load().items.alias("after")
    return after.join(before, "item_id", "left").select(
        "item_id",
        F.zeroifnull("before.n_ratings").alias("n_before"),
        F.col("after.n_ratings").alias("n_after"),
        round_score("before.deviation").alias("deviation_before"),
        round_score("after.deviation").alias("deviation_after"),
    )


def predict_constant_and_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with a constant and the global mean, two naive baselines that any model should outperform."""
    output_columns = {
        "constant_prediction": prediction("constant"),
        "global_prediction": prediction("global"),
    }
    return _score_requests(spark, data_dir, "global", output_columns)


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the user's mean, falling back to the global mean for new or anonymous users."""
    output_columns = {
        "user_seen": F.col("user_mean").isNotNull(),
        "prediction": prediction("user_mean"),
    }
    return _score_requests(spark, data_dir, "user_mean", output_columns)


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the movie's mean, falling back to the global mean for unrated movies."""
    output_columns = {
        "item_seen": F.col("item_mean").isNotNull(),
        "prediction": prediction("item_mean"),
    }
    return _score_requests(spark, data_dir, "item_mean", output_columns)


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the baseline model, using both cold-start strategies for unrated movies."""
    output_columns = {
        "user_seen": F.col("user_mean").isNotNull(),
        "item_seen": F.col("item_deviation").isNotNull(),
        "prediction": prediction("baseline"),
        "prediction_cold_zero": prediction("baseline_cold_zero"),
    }
    return _score_requests(spark, data_dir, "baseline", output_columns)


def point_in_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add mean predictions to each stored rating, using only earlier ratings to avoid data leakage."""
    return predict_point_in_time(load_train(spark, data_dir))


def _score_requests(
    spark: SparkSession, data_dir: str, method: str, answers: dict[str, Column]
) -> DataFrame:
    requests = attach_method_features(
        method, load_train(spark, data_dir), load(spark, data_dir, "score_requests")
    )
    return requests.withColumns(answers).select("request_id", *PAIR_KEYS, *answers)
