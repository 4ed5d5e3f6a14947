"""Connect all similar texts that share an LSH bucket, without materializing every pair in a bucket.

`members` has columns (bucket, node, n_members) and `shingles` has columns (node, shingles), where a node is a distinct
text. Edges have columns (one, other) and are verified by exact shingle comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.reshape import evaluate_once
from halfstar.llm.arrays import sizes_to_offsets
from halfstar.llm.grouping import shuffle_hash_join, drop_singleton_keys
from halfstar.plans.components import relabel_nodes
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize

# A tile compares two blocks of a bucket. A block holds about this many shingles, or this many texts if they are short.
BLOCK_SHINGLES = 1 << 19
BLOCK_TEXTS = 512


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Build `members` from materialized (node, bucket) entries, dropping singleton and duplicate buckets."""
    shared = materialize(drop_singleton_keys(entries, "bucket"))
    membership_hash = F.bit_xor(F.xxhash64("node")).alias("name")
    bucket_stats = shared.groupBy("bucket").agg(
        membership_hash, F.count("*").alias("n_members")
    )
    members = lookup_join(
        shared, bucket_stats.filter("n_members > 1"), "bucket", "inner"
    )
    return materialize(
        members.selectExpr("name AS bucket", "node", "n_members").distinct()
    )


def find_pivot_edges(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return edges from similar members to their bucket's most central node, the pivot.

    One comparison per member is enough to connect most groups.
    """
    with_centrality = members.withColumn(
        "centrality", F.sum("n_members").over(Window.partitionBy("node"))
    )
    pivots = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("other")
    )
    pairs = (
        lookup_join(members, pivots, "bucket")
        .filter("node <> other")
        .selectExpr("node AS one", "other")
    )
    pairs = materialize(pairs.distinct())

    with_member_shingles = shuffle_hash_join(pairs, shingles.toDF("one", "own"), "one")
    with_both_shingles = lookup_join(
        with_member_shingles,
        shingles.toDF("other", "others"),
        KeyDistribution(pairs, "other"),
    )
    overlaps = with_both_shingles.select(
        "*", evaluate_once(common=F.size(F.array_intersect("own", "others")))
    )
    return overlaps.filter(
        F.expr("common / (size(own) + size(others) - common)") >= threshold
    ).select("one", "other")


def find_cross_component_edges(
    members: DataFrame, shingles: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between components to connect the similar pairs that `find_pivot_edges` left disconnected.

    The search covers only buckets that span multiple components, and only texts that could still match another
    component. Candidates are compared in tiles of bounded size, and each tile emits a spanning forest.
    """
    unresolved = members.filter("n_members > 2").selectExpr(
        "bucket", "node", "node AS label"
    )
    labelled = relabel_nodes(unresolved, "label", labels)
    distribution = KeyDistribution(unresolved, "bucket")
    bucket_flags = labelled.groupBy("bucket").agg(
        F.expr("min(label) < max(label)").alias("is_divided")
    )
    mixed_buckets = materialize(
        lookup_join(
            labelled, bucket_flags.filter("is_divided"), distribution, "left_semi"
        )
    )
    texts = materialize(
        shuffle_hash_join(
            mixed_buckets.select("node", "label").distinct(), shingles, "node"
        )
    )
    candidates = materialize(
        mixed_buckets.join(_filter_by_shingle_overlap(texts, threshold), "node")
    )
    tiles = shuffle_hash_join(
        _replicate_to_tiles(candidates, distribution), texts.drop("label"), "node"
    ).groupBy("bucket", "left_block", "right_block")
    return tiles.applyInArrow(
        lambda tile: _spanning_forest(tile, threshold), "one bigint, other bigint"
    )


def _filter_by_shingle_overlap(texts: DataFrame, threshold: float) -> DataFrame:
    """Return (node, size) for texts that share at least a `threshold` fraction of their shingles with other components.

    No other text can gain an edge. This prunes buckets of unrelated texts that only have a passage in common.
    """
    occurrences = texts.select("node", "label", F.explode("shingles").alias("shingle"))
    shingle_flags = occurrences.groupBy("shingle").agg(
        F.expr("min(label) < max(label)").alias("is_shared")
    )
    per_text = lookup_join(occurrences, shingle_flags, "shingle").groupBy("node")
    overlap_counts = per_text.agg(
        F.count("*").alias("size"), F.count_if("is_shared").alias("n_shared")
    )
    return overlap_counts.filter(F.expr("n_shared / size") >= threshold).select(
        "node", "size"
    )


def _replicate_to_tiles(members: DataFrame, distribution: KeyDistribution) -> DataFrame:
    """Replicate each member to every tile (left_block, right_block) that includes its block.

    The blocks of a bucket's largest component come last and are never on the left, so they are not compared with each
    other. A bucket with a single component has no tiles.
    """
    volume = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS))
    components = members.groupBy("bucket", "label").agg(F.sum(volume).alias("volume"))
    largest_component = F.max(F.struct("volume", "label")).alias("main")
    buckets = components.groupBy("bucket").agg(
        largest_component, F.sum("volume").alias("total")
    )
    layout = buckets.filter("total > main.volume").selectExpr(
        "bucket",
        "main.label AS main_label",
        "ceil(total - main.volume) AS n_left",
        "ceil(main.volume) AS n_main",
    )
    block_expr = "if(label = main_label, n_left + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_left))"
    partner_expr = "explode(sequence(0, if(block < n_left, n_left + n_main, n_left) - 1)) AS partner"
    blocks = (
        lookup_join(members, layout, distribution, "inner")
        .withColumn("block", F.expr(block_expr))
        .selectExpr("*", partner_expr)
    )
    tile_key_exprs = [
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    ]
    return blocks.selectExpr("bucket", *tile_key_exprs, "block", "node", "label")


def _spanning_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest over component labels that connects all similar (left, right) text pairs in a tile."""
    tile = tile.sort_by("block")
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    n_left = blocks.searchsorted(tile["left_block"][0].as_py(), "right")
    first_right = blocks.searchsorted(tile["right_block"][0].as_py())
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    offsets = sizes_to_offsets(sizes)
    right_codes = codes[offsets[first_right] :]
    right_starts = offsets[first_right:-1] - offsets[first_right]

    src_labels, dst_labels = [], []
    for left_index in range(n_left):
        in_other_component = labels[first_right:] != labels[left_index]
        if not in_other_component.any():
            continue
        in_left_text = np.zeros(len(codes), bool)
        in_left_text[codes[offsets[left_index] : offsets[left_index + 1]]] = True
        n_shared = np.add.reduceat(
            in_left_text.take(right_codes), right_starts, dtype=np.int32
        )
        is_similar = (
            n_shared / (sizes[left_index] + sizes[first_right:] - n_shared) >= threshold
        )
        for label in set(
            labels[first_right:][in_other_component & is_similar].tolist()
        ):
            src_labels.append(label)
            dst_labels.append(labels[left_index])
            labels[labels == label] = labels[left_index]
    return pa.table(
        {
            "one": pa.array(src_labels, pa.int64()),
            "other": pa.array(dst_labels, pa.int64()),
        }
    )
