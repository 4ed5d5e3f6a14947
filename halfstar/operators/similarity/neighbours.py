"""Approximate nearest neighbours for all users, at a cost nearly linear in the number of ratings.

Each user gets a weighted MinHash signature over their (item, like or dislike) pairs. Hashes are more likely to collide
the more two users agree on items that both weight heavily, so sorting by signature puts similar users close together.
The sorted users are split into fixed-size groups, regardless of hash skew, and exact similarities within each group
are computed by matrix multiplication. This is repeated for several orderings, whose number grows with the user count,
and the best matches are kept. A group with too many ratings for one task is sliced by item, and the partial dot
products are summed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.arrow import list_entries
from halfstar.functions.reshape import explode_variants
from halfstar.functions.scoring import DEFAULT_TOP_K, round_score
from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.similarity.tastes import taste_length, taste_matrix
from halfstar.plans.joins import lookup_join
from halfstar.plans.ranking import with_row_numbers, top_k
from halfstar.plans.scratch import materialize, materialize_if_large, scratch_scope

MIN_ACTIVE_ITEMS = 20
GROUP_SIZE = 512
ORDERINGS_PER_DOUBLING = 3
RATINGS_PER_TASK = 1 << 21
# User vectors are stored in chunks of about this many items.
VECTOR_LENGTH = 4096

_MIN_ORDERINGS = 8
_SORT_KEYS = ("first_draw", "second_draw", "third_draw")
_COLUMN_BATCH_SIZE = 4096
_DOT_PRODUCT_SCHEMA = "ordering int, user_id bigint, neighbour_id bigint, dot double"


def find_approx_neighbours(
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_items: int = MIN_ACTIVE_ITEMS,
    *,
    n_orders: int | None = None,
    group_size: int = GROUP_SIZE,
    vector_length: int = VECTOR_LENGTH,
    ratings_per_task: int = RATINGS_PER_TASK,
) -> DataFrame:
    """Find up to `k` approximate neighbours, with exact similarities, for each user with at least `min_items` items.

    Increasing `n_orders` or `group_size` improves recall. `vector_length` and `ratings_per_task` only control how the
    work is partitioned and never cause ratings to be dropped.
    """
    with scratch_scope(ratings.sparkSession) as keep:
        tastes = taste_matrix(ratings).filter(f"n_items >= {min_items} AND taste <> 0")
        norms = materialize_if_large(tastes.groupBy("user_id").agg(taste_length()))
        n_chunks = _next_power_of_two(F.col("n_items") / vector_length)
        chunks = _split_user_vectors(
            tastes.selectExpr(*PAIR_KEYS, "n_items", "taste AS weight"), n_chunks
        ).join(norms, "user_id")
        normalized_weights = F.transform(
            "weights", lambda weight: weight / F.col("length")
        )
        chunks = materialize(
            chunks.withColumn("weights", normalized_weights).drop("length")
        )

        members = _assign_candidate_groups(
            tastes,
            n_orders or _choose_n_orderings(norms.count() / group_size),
            group_size,
        )
        n_slices = _next_power_of_two(
            F.sum("n_items").over(Window.partitionBy("ordering", "group"))
            / ratings_per_task
        )
        members = materialize(
            members.withColumns({"n_pieces": n_chunks, "n_slices": n_slices})
        )
        dot_products = _compute_group_dot_products(
            members.filter("n_slices = 1"), chunks, k
        )
        if not (sliced_members := members.filter("n_slices > 1")).isEmpty():
            dot_products = dot_products.union(
                _compute_group_dot_products(sliced_members, chunks, None)
                .groupBy(*dot_products.columns[:-1])
                .sum("dot")
            )

        # Repartition by user so that deduplication across orderings and ranking share a single shuffle.
        pairs = dot_products.repartition("user_id").groupBy("user_id", "neighbour_id")
        similarities = pairs.agg(round_score(F.max("dot")).alias("similarity"))
        ranked = top_k(
            similarities.filter("similarity > 0"),
            k,
            ["user_id"],
            [F.desc("similarity"), F.col("neighbour_id")],
        )
        return keep(ranked.select("user_id", "rank", "neighbour_id", "similarity"))


def _choose_n_orderings(n_groups: float) -> int:
    """Scale the number of orderings logarithmically to maintain recall. A single group is exact and needs only one."""
    return (
        1
        if n_groups <= 1
        else max(
            _MIN_ORDERINGS, math.ceil(ORDERINGS_PER_DOUBLING * math.log2(n_groups))
        )
    )


def _next_power_of_two(value: Column) -> Column:
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(value, F.lit(1))))).cast("bigint")


def _split_user_vectors(weights: DataFrame, n_chunks: Column) -> DataFrame:
    """Split each user's vector into chunks, returning (user_id, piece, items, weights).

    Items are mapped to sequential indices whose low bits determine both chunk and slice. Each chunk is shuffled once
    per ordering, so it is kept compact: indices use a narrow type, and entries are sorted by weight to compress better.
    """
    items = materialize(weights.select("item_id").distinct())
    index_col = (
        F.col("place").cast("int" if items.count() < 2**31 else "bigint").alias("item")
    )
    item_indices = with_row_numbers(
        items, [F.xxhash64("item_id"), F.col("item_id")]
    ).select("item_id", index_col)
    entries = lookup_join(weights, item_indices, "item_id", "inner")
    entries_by_chunk = entries.groupBy(
        "user_id", F.pmod("item", n_chunks).alias("piece")
    )
    chunks = entries_by_chunk.agg(
        F.sort_array(F.collect_list(F.struct("weight", "item"))).alias("entries")
    )
    return chunks.selectExpr(
        "user_id", "piece", "entries.item AS items", "entries.weight AS weights"
    )


def _weighted_minhash(seed: int) -> Column:
    """Return an aggregate that samples an `opinion` weighted by squared `taste`, using the same hash for all users."""
    uniform = (F.hash("opinion", F.lit(seed)) + (2**31 + 0.5)) / 2**32
    return F.min_by("opinion", -F.log(uniform) / (F.col("taste") * F.col("taste")))


def _assign_candidate_groups(
    tastes: DataFrame, n_orders: int, group_size: int
) -> DataFrame:
    """Return (ordering, group, user_id, n_items), sorting users by different MinHash values in each ordering."""
    features_by_user = tastes.withColumn(
        "opinion", F.xxhash64("item_id", F.col("taste") > 0)
    ).groupBy("user_id", "n_items")
    signatures = materialize(
        features_by_user.agg(
            F.array(*map(_weighted_minhash, range(n_orders))).alias("draws")
        )
    )
    orderings = {
        ordering: {
            key: F.col("draws")[(ordering + offset) % n_orders]
            for offset, key in enumerate(_SORT_KEYS)
        }
        for ordering in range(n_orders)
    }
    keyed = signatures.select(
        "user_id", "n_items", explode_variants("ordering", orderings)
    )
    ranked = with_row_numbers(
        keyed, [*map(F.col, _SORT_KEYS), F.col("user_id")], by=["ordering"]
    )
    return ranked.selectExpr(
        "ordering", f"(place - 1) DIV {group_size} AS group", "user_id", "n_items"
    )


def _compute_group_dot_products(
    members: DataFrame, chunks: DataFrame, k: int | None
) -> DataFrame:
    """Compute `_DOT_PRODUCT_SCHEMA` rows per group and slice, sending each chunk to all slices its items may fall in."""
    assignments = members.selectExpr(
        "*", "explode(sequence(0, greatest(n_pieces, n_slices) - 1)) AS part"
    )
    assignments = assignments.selectExpr(
        "*", "part % n_pieces AS piece", "part % n_slices AS slice"
    )
    slice_keys = ["ordering", "group", "slice"]
    slices = assignments.join(chunks, ["user_id", "piece"]).select(
        *slice_keys, "n_slices", "user_id", "items", "weights"
    )
    return slices.groupBy(*slice_keys).applyInArrow(
        lambda table: _find_nearest_in_slice(table, k), _DOT_PRODUCT_SCHEMA
    )


def _find_nearest_in_slice(table: pa.Table, k: int | None) -> pa.Table:
    """Return nonzero dot products between members over the slice's items, limited to the top `k` per member if set."""
    ordering, slice_id, n_slices = (
        table[name][0].as_py() for name in ("ordering", "slice", "n_slices")
    )
    user_ids, row_to_member = np.unique(
        table["user_id"].to_numpy(), return_inverse=True
    )
    row_idx, items = list_entries(table["items"])
    in_slice = items % n_slices == slice_id
    dot_products = _compute_dot_products(
        len(user_ids),
        row_to_member[row_idx[in_slice]],
        items[in_slice],
        list_entries(table["weights"])[1][in_slice],
    )
    if k is not None and k < len(user_ids):
        np.put_along_axis(
            dot_products, np.argpartition(dot_products, -k, axis=1)[:, :-k], 0, axis=1
        )
    user_idx, neighbour_idx = np.nonzero(dot_products)
    columns = (
        np.full(len(user_idx), ordering, np.int32),
        user_ids[user_idx],
        user_ids[neighbour_idx],
        dot_products[user_idx, neighbour_idx],
    )
    return pa.table(list(columns), names=["ordering", "user_id", "neighbour_id", "dot"])


def _compute_dot_products(
    n_members: int, member_idx: np.ndarray, items: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the pairwise dot products of the members' sparse vectors, with the diagonal set to zero."""
    _, item_idx, n_raters = np.unique(items, return_inverse=True, return_counts=True)
    # Only items shared by at least two members get a column.
    column_idx = np.where(n_raters > 1, np.cumsum(n_raters > 1) - 1, -1)[item_idx]
    dot_products = np.zeros((n_members, n_members))
    for start in range(0, column_idx.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        in_batch = (column_idx >= start) & (column_idx < start + _COLUMN_BATCH_SIZE)
        matrix = np.zeros((n_members, column_idx[in_batch].max() - start + 1))
        matrix[member_idx[in_batch], column_idx[in_batch] - start] = weights[in_batch]
        dot_products += matrix @ matrix.T
    np.fill_diagonal(dot_products, 0)
    return dot_products
