"""Near-duplicate detection using weighted MinHash, LSH banding, exact verification and connected components.

A duplicate class is a set of documents connected by identical text or by similarity at or above the threshold.
Identical texts are deduplicated into one node before bucketing, and no step materializes all pairs within a group.

Null text is treated as empty. Texts without words match only if they are identical, and a text shorter than one
shingle is compared as a whole. Rows with a null doc_id are processed normally but sort last within their class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.grouping import shuffle_hash_join
from halfstar.llm.near_duplicates.links import (
    find_pivot_edges,
    find_cross_component_edges,
    find_shared_buckets,
)
from halfstar.llm.near_duplicates.sketches import SimilarityConfig
from halfstar.plans.components import find_connected_components, relabel_nodes
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize, scratch_scope

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return (doc_id, class_id, class_size) for each input row, including duplicate rows.

    class_id is the smallest doc_id in the class, so a document without duplicates forms its own class.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = _compute_sketches(docs, config)
        texts = _cluster_texts(docs, sketches, config)
        agg_exprs = [
            F.min("first.doc_id").alias("class_id"),
            F.sum("n_rows").alias("class_size"),
        ]
        classes = lookup_join(
            texts, texts.groupBy("label").agg(*agg_exprs), "label"
        ).select("digest", "class_id", "class_size")
        return persist_result(
            lookup_join(sketches, classes, "digest").select(
                "doc_id", "class_id", "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per duplicate class, choosing the smallest doc_id and preserving all columns."""
    with scratch_scope(docs.sparkSession) as persist_result:
        texts = _cluster_texts(docs, _compute_sketches(docs, config), config)
        canonical_keys = persist_result(
            texts.groupBy("label")
            .agg(F.min("first")["row_key"].alias("row_key"))
            .select("row_key")
        )
    # Deduplicate before the shuffle so that a row repeated millions of times does not skew a task.
    rows = docs.select(_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return shuffle_hash_join(canonical_keys, rows, "row_key").select("row.*")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    return materialize(
        docs.select(
            "doc_id", _row_key(), digest, config.buckets("text").alias("buckets")
        )
    )


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (digest, first, n_rows, label) for each distinct text: its hash, first row, row count and class label."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "row_key")
    ).alias("first")
    deduplicated = sketches.groupBy("digest").agg(
        first_row, F.count("*").alias("n_rows"), F.first("buckets").alias("buckets")
    )
    texts = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    members = find_shared_buckets(
        texts.select("node", F.explode("buckets").alias("bucket"))
    )

    # Shingles are much larger than bucket hashes, so recompute them only for texts that share a bucket.
    candidate_keys = texts.join(members.select("node").distinct(), "node").select(
        "node", "first.row_key"
    )
    candidates = shuffle_hash_join(
        candidate_keys, docs.select(_row_key(), "text"), "row_key"
    ).dropDuplicates(["row_key"])
    shingles = materialize(
        candidates.select("node", config.shingles("text").alias("shingles"))
    )

    labels = find_connected_components(
        find_pivot_edges(members, shingles, config.threshold)
    )
    merged_labels = find_connected_components(
        find_cross_component_edges(members, shingles, labels, config.threshold)
    )
    labelled = relabel_nodes(
        texts.selectExpr("digest", "first", "n_rows", "node AS label"), "label", labels
    )
    return materialize(relabel_nodes(labelled, "label", merged_labels))


def _row_key() -> Column:
    """Hash doc_id and text into a row key, since doc_id alone may be null or duplicated."""
    composite_key = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
    )
    return F.unhex(F.sha2(composite_key, 256)).alias("row_key")
