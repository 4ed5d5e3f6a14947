"""Tests that skew-aware operations match their standard equivalents and spread hot keys across partitions."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import ranking_order
from halfstar.plans.checksums import fingerprint
from halfstar.plans.clustering import cluster_by_keys, filter_by_keys
from halfstar.plans.joins import (
    KeyDistribution,
    RepeatedLookup,
    fan_out_join,
    lookup_join,
)
from halfstar.plans.ranking import with_row_numbers, top_k
from halfstar.plans.scratch import (
    IterationMaterializer,
    materialize,
    materialize_if_large,
    scratch_path,
    scratch_scope,
)
from halfstar.plans.sizes import fits_broadcast
from halfstar.plans.timeline import MIN, SUM, Timeline
from halfstar.session import settings
from halfstar.sources.files import ScratchFolder
from tests.build import create_df
from tests.compare import assert_rows_equal, get_executed_plan
from tests.costs import track_rows_scanned


@pytest.fixture
def eight_tasks(spark):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def _build_skewed_df(spark, n_rows: int = 4000) -> DataFrame:
    return spark.range(n_rows).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    )


def _largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _get_table_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join_with_mixed_key_types(spark, how):
    df = _build_skewed_df(spark)
    lookup_df = spark.range(0, 500, 3).selectExpr("int(id) AS key", "-id AS value")
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large", "eight_tasks")
def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = _build_skewed_df(spark)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert _largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.5
    assert _largest_partition_fraction(lookup_join(df, lookup_df, "key")) < 0.25


def test_uniform_keys_are_not_skewed(spark):
    assert not KeyDistribution(spark.range(5000), "id").is_skewed()
    assert not KeyDistribution(spark.range(0), "id").is_skewed()


def test_broadcast_requires_known_small_size(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9).groupBy((F.col("id") % 10).alias("id")).count()
    assert fits_broadcast(small_df) and materialize_if_large(small_df) is small_df
    assert not fits_broadcast(large_df)
    assert not fits_broadcast(spark.createDataFrame([(1,)], "id bigint"))
    assert "Broadcast" in get_executed_plan(
        lookup_join(spark.range(10**9), small_df, "id", "inner")
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark, tmp_path):
    path = tmp_path / "resent 100%"
    spark.range(20_000_000).selectExpr("id % 300 AS key").write.parquet(str(path))
    assert sum(part.stat().st_size for part in path.iterdir()) < 10 << 20
    assert not fits_broadcast(spark.read.parquet(str(path)))


@pytest.mark.usefixtures("as_if_large", "eight_tasks")
def test_lookup_join_salts_duplicate_keys_by_timestamp(spark):
    ratings = spark.range(4000, numPartitions=1).selectExpr(
        "1L AS user_id", "timestamp_seconds(id) AS rated_at"
    )
    assert (
        _largest_partition_fraction(
            lookup_join(ratings, spark.range(3).toDF("user_id"), "user_id")
        )
        < 0.3
    )


def test_precomputed_key_counts_avoid_input_scan(spark):
    unreadable_df = spark.range(9).selectExpr("bigint(raise_error('scanned')) AS key")
    assert KeyDistribution(
        unreadable_df,
        "key",
        counts=create_df(spark, [(1, 500), (2, 1)], "key bigint, n bigint"),
    ).is_skewed()


@pytest.mark.usefixtures("as_if_large")
def test_fan_out_join_spreads_large_group_across_partitions(spark):
    members_df = spark.range(20_003).selectExpr(
        "id AS member", "if(id < 3, 1, 2) AS team", "if(id < 3, 3, 20000) AS n"
    )
    df = create_df(
        spark,
        [(10, 1, 3), (11, 2, 20_000), (12, 3, 1)],
        "asker bigint, team int, n int",
    )
    joined_df = fan_out_join(df, members_df, ["team"], "member", F.col("n")).select(
        "asker", "member"
    )
    assert_rows_equal(
        joined_df, [(10 if member < 3 else 11, member) for member in range(20_003)]
    )
    assert _largest_partition_fraction(joined_df) < 0.35


@pytest.mark.usefixtures("as_if_large")
def test_repeated_lookup_is_reusable_across_tables(spark):
    df = _build_skewed_df(spark, 400)
    with RepeatedLookup(df, "key") as repeated_lookup:
        for step in (2, 5):
            lookup_df = spark.range(0, 500, step).toDF("key")
            assert_rows_equal(
                repeated_lookup.join(lookup_df), df.join(lookup_df, "key")
            )


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    top_df = top_k(df, 2, ["parity"], [F.desc("id")])
    assert_rows_equal(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_rows_equal(top_k(df, 1, [], [F.col("id")]), [(0, 0, 1)])
    with pytest.raises(ValueError, match="k must be"):
        top_k(df, 0, ["parity"], [F.col("id")])


def test_top_k_supports_large_k(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS parity")
    assert_rows_equal(
        top_k(df, 3000, [], [F.col("id")]), [(n, n % 2, n + 1) for n in range(3000)]
    )
    assert_rows_equal(
        top_k(df, 1500, ["parity"], [F.col("id")]),
        [(n, n % 2, n // 2 + 1) for n in range(3000)],
    )


def test_ranking_order_rounds_extreme_and_halfway_scores(spark):
    scores = [
        1e300,
        1e305,
        -1e305,
        -1e300,
        3e-9,
        2.5e-9,
        2.6e-9,
        2e-9,
        4.0000000001,
        4.0000000004,
    ]
    ranked_df = top_k(
        create_df(spark, enumerate(scores), "item_id bigint, score double"),
        10,
        [],
        ranking_order(),
    )
    assert [row.item_id for row in ranked_df.orderBy("rank").collect()] == [
        1,
        0,
        8,
        9,
        4,
        5,
        6,
        7,
        3,
        2,
    ]


def test_filter_by_few_keys_avoids_full_scan(spark):
    clustered_df = materialize(
        cluster_by_keys(
            spark.range(1_000_000).selectExpr("id", "id DIV 2 AS key"), ["key"]
        )
    )
    with track_rows_scanned(spark) as get_rows_scanned:
        assert_rows_equal(
            filter_by_keys(
                clustered_df, create_df(spark, [(7,), (7,), (-1,)], "key int")
            ),
            [(14, 7), (15, 7)],
        )
    assert get_rows_scanned() < 50_000
    assert filter_by_keys(clustered_df, spark.range(3000).toDF("key")).count() == 6000
    assert filter_by_keys(clustered_df, spark.range(0).toDF("key")).isEmpty()


def test_fingerprint_ignores_row_order_but_not_duplicates_or_nulls(spark):
    tables = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
    ]
    fingerprints = [
        fingerprint(create_df(spark, rows, "one bigint, other bigint"))
        for rows in tables
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


@pytest.mark.usefixtures("eight_tasks")
def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(900).selectExpr("id", "if(id < 800, 'large', 'small') AS team")
    numbered_df = with_row_numbers(df, [F.desc("id")], by=["team"])
    id_upper_bounds = {"large": 800, "small": 900}
    assert_rows_equal(
        numbered_df, [(n, team, id_upper_bounds[team] - n) for n, team in df.collect()]
    )
    assert _largest_partition_fraction(numbered_df) < 0.3


@pytest.mark.usefixtures("as_if_large", "eight_tasks")
@pytest.mark.parametrize(
    ("keys", "fold", "plain"),
    [([], SUM, sum), (["key"], SUM, sum), (["key"], MIN, min)],
)
def test_timeline_aggregates_only_strictly_earlier_events(spark, keys, fold, plain):
    rng = random.Random(1)
    timestamps = [*range(-100, 100), *[7] * 100, 2**62, 2**62 + 1, -(2**62)]
    events = [
        (n, rng.choice([0, n % 90]), rng.choice(timestamps), rng.randrange(1000))
        for n in range(900)
    ]
    timeline = Timeline(
        create_df(
            spark, events, "id bigint, key bigint, instant bigint, amount bigint"
        ),
        "instant",
    )
    result = timeline.before(timeline.events, keys, fold, past=F.col("amount"))

    def aggregate_prior_events(key: int, timestamp: int) -> int | None:
        amounts = [
            amount
            for _, event_key, event_time, amount in events
            if event_time < timestamp and (event_key == key or not keys)
        ]
        return plain(amounts) if amounts else None

    assert_rows_equal(
        result.select("id", "past"),
        [
            (n, aggregate_prior_events(key, timestamp))
            for n, key, timestamp, _ in events
        ],
    )
    assert _largest_partition_fraction(result) < 0.3


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert _get_table_dir(materialize(spark.range(3))).is_relative_to(tmp_path)


def test_small_table_is_written_to_few_files(spark):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "500", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered_df = with_row_numbers(spark.range(1000), [F.desc("id")])
    assert len(numbered_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert_rows_equal(numbered_df, [(n, 1000 - n) for n in range(1000)])


def test_small_hash_join_with_many_partitions_fits_in_memory(spark):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "500", "spark.sql.adaptive.enabled": "false"},
    ):
        lookup_df = (
            spark.range(2000)
            .selectExpr("string(id) AS key", "2 * id AS double")
            .hint("shuffle_hash")
        )
        joined_df = materialize(
            spark.range(2000).selectExpr("string(id) AS key").join(lookup_df, "key")
        )
    assert len(joined_df.inputFiles()) > spark.sparkContext.defaultParallelism
    assert_rows_equal(joined_df, [(str(n), 2 * n) for n in range(2000)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_tables_are_deleted_when_no_longer_needed(spark):
    retained_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dir = _get_table_dir(materialize(spark.range(1)))
    materializer = IterationMaterializer()
    first_df = materializer.advance(spark.range(1))
    second_df = materializer.advance(first_df.selectExpr("id + 1 AS id"))
    assert not scoped_dir.exists() and not _get_table_dir(first_df).exists()
    assert_rows_equal(retained_df.union(second_df), [(0,), (1,)])


def test_scratch_cleanup_rejects_unmanaged_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this application"):
        ScratchFolder(spark.sparkContext, str(tmp_path)).free(str(tmp_path))
    assert tmp_path.exists()
