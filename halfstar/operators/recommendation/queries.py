"""Recommendation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scoring import LIKE_THRESHOLD, DEFAULT_TOP_K, ranking_order
from halfstar.functions.validity import is_valid_prediction
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.recommendation import measures
from halfstar.plans.joins import lookup_join
from halfstar.plans.ranking import top_k
from halfstar.plans.scratch import materialize, scratch_path
from halfstar.sources.datasets import load, load_test, load_train
from halfstar.sources.reports import write_report


def popularity_exponent_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the damping exponent trades prediction error against the rating and popularity of top items."""
    return measures.sweep_exponents(
        BaselineModel.fit(load_train(spark, data_dir)).describe(
            load_test(spark, data_dir)
        )
    )
