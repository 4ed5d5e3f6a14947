"""Entry points that run the streaming jobs on the tables in a data directory.

Each call processes the files not yet checkpointed in `output_dir` and returns the cumulative result, so scheduled
calls keep the output up to date. Without an `output_dir`, the job starts from scratch and its tables last only for
the session.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.store import ModelStore
from halfstar.plans.scratch import scratch_path
from halfstar.sources.datasets import load, load_train
from halfstar.streaming.activity import DailyRatings, TrendingItems
from halfstar.streaming.feedback import RequestFeedback
from halfstar.streaming.feeds import read_dataset_stream
from halfstar.streaming.job import StreamJob
from halfstar.streaming.ratings import LiveMeans, LiveRatings
from halfstar.streaming.recommendations import LiveRecommendations
from halfstar.streaming.scoring import ErrorMonitor, RequestScorer


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest change per user-item pair, handling late, out-of-order and duplicate changes."""
    job = LiveRatings(spark, _resolve_output_dir(spark, output_dir))
    return job.start(_read_change_stream(spark, data_dir)).wait().result()


def stream_user_item_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean rating per user and per movie, excluding superseded and deleted ratings."""
    job = LiveMeans(spark, _resolve_output_dir(spark, output_dir))
    return job.start(_read_change_stream(spark, data_dir)).wait().result()


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily vote counts and mean ratings, counting votes that arrived over a day late separately."""
    job = DailyRatings(spark, _resolve_output_dir(spark, output_dir))
    return job.start(_read_change_stream(spark, data_dir)).wait().result()


def stream_trending_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five movies by vote count per seven-day sliding window, as a measure of recent popularity."""
    job = TrendingItems(spark, _resolve_output_dir(spark, output_dir))
    return (
        job.start(_read_change_stream(spark, data_dir), load(spark, data_dir, "movies"))
        .wait()
        .result()
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's baseline and popularity-damped scores, using a model trained on historical ratings."""
    job = RequestScorer(spark, _resolve_output_dir(spark, output_dir))
    return (
        job.start(
            _read_request_stream(spark, data_dir), _load_or_fit_model(job, data_dir)
        )
        .wait()
        .result()
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the daily prediction error of a model trained on historical ratings, to show when it needs retraining."""
    job = ErrorMonitor(spark, _resolve_output_dir(spark, output_dir))
    return (
        job.start(
            _read_change_stream(spark, data_dir), _load_or_fit_model(job, data_dir)
        )
        .wait()
        .result()
    )


def stream_request_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each scoring request with the user's first vote on that movie in the next 24 hours, if any."""
    job = RequestFeedback(spark, _resolve_output_dir(spark, output_dir))
    return (
        job.start(
            _read_request_stream(spark, data_dir), _read_change_stream(spark, data_dir)
        )
        .wait()
        .result()
    )


def stream_user_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five popularity-damped recommendations for each user who voted, as of their latest vote."""
    job = LiveRecommendations(spark, _resolve_output_dir(spark, output_dir))
    return (
        job.start(_read_change_stream(spark, data_dir), load_train(spark, data_dir))
        .wait()
        .result()
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "stream")


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_stream(spark, data_dir, "rating_changes")


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_stream(spark, data_dir, "score_requests")


def _load_or_fit_model(job: StreamJob, data_dir: str) -> BaselineModel:
    """Load the job's model, or fit and save one, so it stays fixed across restarts even if the training data grows."""
    return ModelStore(job.spark, f"{job.output_dir}/model").load_or_fit(
        load_train(job.spark, data_dir)
    )
