"""Tune the number of probes per query by measuring recall against brute-force search on a sample of the queries."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.search.polytopes import PolytopeHasher
from halfstar.llm.search.reranking import to_matrix, top_k_pairs, iter_row_blocks
from halfstar.plans.ranking import top_k

SAMPLE_QUERIES = 128


def tune_probes(
    all_queries: DataFrame,
    points: DataFrame,
    hasher: PolytopeHasher,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return roughly the fewest probes per table that reach the target recall@k on a sample, and the recall reached."""
    sample = all_queries.orderBy(F.xxhash64("vector")).limit(SAMPLE_QUERIES).toArrow()
    queries = to_matrix(sample["vector"], hasher.dimension)
    ground_truth = _exact_neighbours(queries, points, k).toArrow()
    true_buckets = hasher.buckets(to_matrix(ground_truth["vector"], hasher.dimension))
    buckets_by_query = [
        true_buckets[ground_truth["query"].to_numpy() == query]
        for query in range(len(queries))
    ]
    n_probes = 1
    while True:
        pairs = zip(buckets_by_query, hasher.probes(queries, n_probes), strict=True)
        recall = sum(
            np.isin(expected, probed).any(axis=1).sum() for expected, probed in pairs
        ) / len(ground_truth)
        if recall >= target_recall:
            return n_probes, float(recall)
        n_probes = math.ceil(1.2 * n_probes)


def _exact_neighbours(queries: np.ndarray, points: DataFrame, k: int) -> DataFrame:
    """Return (query, vector) for each query's exact top `k`. Each task keeps only its running top k between blocks."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_top_k = []
        for batch in batches:
            for block in iter_row_blocks(len(batch), max(queries.shape)):
                rows = pa.concat_batches([*running_top_k, batch[block]])
                vectors = to_matrix(rows["vector"], queries.shape[1])
                query_idx, row_idx, scores = top_k_pairs(
                    queries, vectors, rows["vec_id"].to_numpy(), k
                )
                running_top_k = [rows.take(np.unique(row_idx))]
        if running_top_k:
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "vec_id": rows["vec_id"].take(row_idx),
                    "score": scores,
                }
            )

    scored = points.mapInArrow(
        scan_partition, "query bigint, vec_id bigint, score double"
    )
    nearest = top_k(scored, k, ["query"], [F.desc("score"), F.col("vec_id")])
    return (
        points.join(F.broadcast(nearest), "vec_id")
        .dropDuplicates(["query", "rank"])
        .select("query", "vector")
    )
