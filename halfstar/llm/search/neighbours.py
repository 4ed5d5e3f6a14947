"""Approximate maximum inner product search: LSH candidate generation followed by exact reranking.

Queries and corpus rows are shuffled by bucket, so neither side has to be small. Identical vectors are deduplicated
first, and oversized buckets are split into bounded tiles, all of which are searched. Buckets are processed in passes,
so only a few copies of the vectors are on disk at a time, however many tables and probes the target recall requires.

Both inputs have the columns vec_id and embedding. A row is ignored if its id is null, or if its vector is null, all
zeros, or contains a null or non-finite value. Shorter vectors are zero-padded. An id that appears in multiple rows
counts once, with its best score.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array
from halfstar.llm.search.polytopes import PolytopeHasher
from halfstar.llm.search.reranking import to_matrix, top_k_pairs, iter_row_blocks
from halfstar.llm.search.tuning import tune_probes
from halfstar.plans.joins import lookup_join
from halfstar.plans.ranking import top_k
from halfstar.plans.scratch import IterationMaterializer, materialize, scratch_scope

ROWS_PER_BUCKET = 128
TILE_SIDE = 1024
# Average number of times each vector is shuffled per pass.
COPIES_PER_PASS = 2
_SCORED_SCHEMA = "query bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_log = logging.getLogger(__name__)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    n_tables: int = 8,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` neighbours, excluding its own id.

    Scores are double-precision inner products, with ties broken by the smaller vec_id. Every row is indexed. The probe
    count is increased until a bounded sample of the queries reaches the target `recall`. A query whose buckets contain
    fewer than `k` rows is retried with coarser buckets.
    """
    if not 0 < recall <= 1 or min(k, n_tables) < 1:
        raise ValueError(
            "recall must lie in (0, 1], and k and n_tables must be positive"
        )
    spark, depth = corpus.sparkSession, k + 1
    with scratch_scope(spark) as keep:
        valid_queries = materialize(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        # Among identical vectors, only those with the smallest ids can appear in any query's top k.
        points = materialize(
            top_k(
                _filter_valid_vectors(corpus).distinct(),
                depth,
                ["vector"],
                [F.col("vec_id")],
            ).drop("rank")
        )
        if valid_queries.isEmpty() or points.isEmpty():
            return spark.createDataFrame([], _RESULT_SCHEMA)
        unique_queries = materialize(
            valid_queries.select("vector")
            .distinct()
            .withColumn("query", F.monotonically_increasing_id())
        )
        neighbours = _search(unique_queries, points, depth, recall, n_tables)
        query_id_map = materialize(
            lookup_join(valid_queries, unique_queries, "vector").select(
                "query_id", "query"
            )
        )
        candidates = lookup_join(query_id_map, neighbours, "query", "inner").filter(
            "vec_id <> query_id"
        )
        return keep(
            _rank_candidates(candidates, "query_id", k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.selectExpr(
        "cast(vec_id AS bigint) AS vec_id", "embedding AS vector"
    )


def _search(
    queries: DataFrame, points: DataFrame, depth: int, recall: float, n_tables: int
) -> DataFrame:
    """Return (query, vec_id, score) with at least `depth` points per query, or all points if there are fewer."""
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    n_points, largest_norm, dimension = points.agg(
        F.count("*"), F.max(norm), F.max(F.size("vector"))
    ).first()
    dimension = max(dimension, queries.agg(F.max(F.size("vector"))).first()[0])
    bits = (n_points // max(2 * ROWS_PER_BUCKET, 4 * depth)).bit_length()
    hasher = PolytopeHasher(
        dimension, largest_norm or 1.0, bits, n_tables if bits else 1
    )
    n_probes, sample_recall = tune_probes(queries, points, hasher, depth, recall)
    _log.info(
        "%s with %d probes has a recall of %.3f on the sample",
        hasher,
        n_probes,
        sample_recall,
    )

    neighbours = latest = _probe_top_k(queries, points, hasher, n_probes, depth)
    while (
        bits
        and not (
            queries := queries.join(
                latest.filter(f"rank = {depth}"), "query", "left_anti"
            )
        ).isEmpty()
    ):
        bits //= 2
        latest = _probe_top_k(
            queries, points, replace(hasher, bits=bits, n_tables=1), n_probes, depth
        )
        neighbours = neighbours.union(latest)
    return neighbours.drop("rank")


def _probe_top_k(
    queries: DataFrame,
    points: DataFrame,
    hasher: PolytopeHasher,
    n_probes: int,
    depth: int,
) -> DataFrame:
    """Return (query, vec_id, score, rank) for the top `depth` points in each query's buckets.

    `floor` is a query's current score at rank `depth`. It prunes nearly all later candidates before they are shuffled.
    """
    query_buckets = _hash_to_buckets(
        lambda vectors: hasher.probes(vectors, n_probes), hasher.dimension, n_probes
    )
    hashed_queries = queries.selectExpr(
        "true AS asks", "query AS id", "vector"
    ).withColumn("buckets", query_buckets)
    point_buckets = _hash_to_buckets(hasher.buckets, hasher.dimension, 1)
    hashed_points = points.selectExpr(
        "false AS asks", "vec_id AS id", "vector"
    ).withColumn("buckets", point_buckets)

    def rerank(tile: pa.Table) -> pa.Table:
        is_query, ids, thresholds = (
            tile[name].to_numpy() for name in ("asks", "id", "floor")
        )
        if is_query.all() or not is_query.any():
            return pa.table(
                {"query": ids[:0], "vec_id": ids[:0], "score": thresholds[:0]}
            )
        vectors = to_matrix(tile["vector"], hasher.dimension)
        query_idx, row_idx, scores = top_k_pairs(
            vectors[is_query],
            vectors[~is_query],
            ids[~is_query],
            depth,
            thresholds[is_query],
        )
        return pa.table(
            {
                "query": ids[is_query][query_idx],
                "vec_id": ids[~is_query][row_idx],
                "score": scores,
            }
        )

    with scratch_scope(points.sparkSession):
        hashed = materialize(hashed_queries.unionByName(hashed_points))
        grids = materialize(_oversized_bucket_grids(hashed))
        n_passes = math.ceil(
            hashed.agg(F.avg(F.size("buckets"))).first()[0] / COPIES_PER_PASS
        )
        best, materializer = (
            queries.selectExpr(
                "query", "0L AS vec_id", "0D AS score", "0 AS rank"
            ).limit(0),
            IterationMaterializer(),
        )
        for pass_idx in range(n_passes):
            entries = _with_score_thresholds(hashed, best, depth).withColumn(
                "bucket", F.explode("buckets")
            )
            tiles = _replicate_to_tiles(
                entries.filter(
                    F.pmod(F.xxhash64("bucket"), F.lit(n_passes)) == pass_idx
                ),
                grids,
            )
            scored = tiles.groupBy("bucket", "tile").applyInArrow(
                rerank, _SCORED_SCHEMA
            )
            best = materializer.advance(
                _rank_candidates(scored.union(best.drop("rank")), "query", depth)
            )
        return best


def _with_score_thresholds(hashed: DataFrame, best: DataFrame, depth: int) -> DataFrame:
    thresholds = best.filter(F.col("rank") == depth).selectExpr(
        "query AS id", "score AS floor"
    )
    queries = hashed.filter("asks").join(thresholds, "id", "left")
    return queries.unionByName(
        hashed.filter("NOT asks"), allowMissingColumns=True
    ).fillna(-math.inf, "floor")


def _oversized_bucket_grids(hashed: DataFrame) -> DataFrame:
    """Return the tile grid (bucket, height, width) for each bucket whose queries or points do not fit in one tile."""
    height, width = (
        F.ceil(F.count_if(side) / TILE_SIDE) for side in (F.col("asks"), ~F.col("asks"))
    )
    buckets = hashed.select("asks", F.explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    return buckets.agg(height.alias("height"), width.alias("width")).filter(
        "height > 1 OR width > 1"
    )


def _replicate_to_tiles(entries: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each query across one row of its bucket's tile grid, and each point across one column."""
    with_grid = (
        lookup_join(entries, grids, "bucket")
        .fillna(1, ["height", "width"])
        .filter("height > 0 AND width > 0")
    )
    salt_expr = "pmod(xxhash64(id), if(asks, height, width)) AS own"
    replicated = with_grid.selectExpr(
        "*", salt_expr, "explode(sequence(0, if(asks, width, height) - 1)) AS facing"
    )
    tile_expr = "if(asks, own * width + facing, facing * width + own) AS tile"
    return replicated.selectExpr("bucket", tile_expr, "asks", "id", "vector", "floor")


def _hash_to_buckets(
    hash_func: Callable[[np.ndarray], np.ndarray], dimension: int, n_probes: int
) -> Column:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for block in iter_row_blocks(len(vectors), 4 * dimension * n_probes):
                buckets = hash_func(to_matrix(vectors[block], dimension))
                yield to_list_array(
                    buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
                )

    return F.arrow_udf(hash_batches, "array<bigint>")("vector")


def _rank_candidates(scored: DataFrame, query: str, k: int) -> DataFrame:
    deduped = scored.groupBy(query, "vec_id").agg(F.max("score").alias("score"))
    return top_k(deduped, k, [query], [F.desc("score"), F.col("vec_id")])
