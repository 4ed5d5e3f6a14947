"""Find accounts that rated nearly the same movies, using an exact set-similarity join with prefix filtering.

With items sorted by ascending frequency, two sufficiently similar sets must share an item in their prefixes. Only the
prefixes are joined, so popular movies rarely enter the join. A bitmap signature of each set then prunes nearly all
false positives before the full sets are compared. Accounts with identical item sets are deduplicated first.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS
from halfstar.plans.components import find_connected_components, relabel_nodes
from halfstar.plans.joins import fan_out_join, lookup_join
from halfstar.plans.scratch import materialize, materialize_if_large, scratch_scope

MIN_ITEMS = 20
MIN_OVERLAP = Fraction(4, 5)

_SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(4)]
_TIE_BREAKS = 256


def find_linked_users(
    ratings: DataFrame, min_items: int = MIN_ITEMS, min_overlap: Fraction = MIN_OVERLAP
) -> DataFrame:
    """Return (user_id, n_items, n_matches, closest_user_id, overlap, group_id, group_size) for each matched user.

    Two users match if each rated at least `min_items` items and their item sets have a Jaccard similarity of at least
    `min_overlap`. Groups are connected components of the match graph, identified by their smallest user id. Ties for
    the closest user go to the smaller id.
    """
    with scratch_scope(ratings.sparkSession) as keep:
        user_items = materialize(ratings.select(*PAIR_KEYS).distinct())
        users = _with_set_ids(user_items, min_items)
        duplicate_id = F.min(F.nullif("user_id", "set_id")).alias("twin_id")
        sets = materialize(
            users.groupBy("set_id", "n_items", *_SIGNATURE_COLUMNS).agg(
                F.count("*").alias("n_users"), duplicate_id
            )
        )
        canonical_users = sets.selectExpr("set_id AS user_id", "n_items")
        items = materialize(
            lookup_join(
                user_items, canonical_users, "user_id", "inner"
            ).withColumnRenamed("user_id", "set_id")
        )
        matches = materialize(
            _verified(
                _find_candidate_pairs(items, sets, min_overlap), items, min_overlap
            )
        )
        return keep(_summarize_user_matches(users, sets, matches))


def _with_set_ids(user_items: DataFrame, min_items: int) -> DataFrame:
    """Return the bitmap signature and `set_id` of each user with at least `min_items` items.

    `set_id` is the smallest id among the users whose item sets have the same 128-bit hash.
    """
    bit = F.pmod(F.hash("item_id"), F.lit(64 * len(_SIGNATURE_COLUMNS)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    word_masks = [
        F.when(F.floor(bit / 64) == word, mask)
        for word in range(len(_SIGNATURE_COLUMNS))
    ]
    signature = [
        F.zeroifnull(F.bit_xor(word_mask)).alias(name)
        for word_mask, name in zip(word_masks, _SIGNATURE_COLUMNS, strict=True)
    ]
    content_hash = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (0, 1)]
    ).alias("content")
    users = user_items.groupBy("user_id").agg(
        F.count("*").alias("n_items"), content_hash, *signature
    )
    users = materialize(users.filter(F.col("n_items") >= min_items))
    set_ids = users.groupBy("content").agg(F.min("user_id").alias("set_id"))
    return materialize(lookup_join(users, set_ids, "content").drop("content"))


def _find_candidate_pairs(
    items: DataFrame, sets: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return (one, other, n_items, other_items) for each candidate pair of sets, where `one` is the smaller set."""
    ranked = _with_rarer_counts(items)
    # In a match, unshared items make up at most 1 - min_overlap of the larger set and this fraction of the smaller one.
    max_diff_share = (1 - min_overlap) / (1 + min_overlap)
    in_prefix, in_short_prefix = (
        _is_within_share("n_rarer", share, "n_items")
        for share in (1 - min_overlap, max_diff_share)
    )
    prefixes = materialize(
        ranked.filter(in_prefix).join(
            sets.select("set_id", *_SIGNATURE_COLUMNS), "set_id"
        )
    )
    fan_outs = (
        prefixes.filter(in_short_prefix)
        .groupBy("item_id")
        .agg(F.count("*").alias("crowd"))
    )
    with_fan_out = materialize_if_large(
        lookup_join(prefixes, fan_outs, "item_id", "inner")
    )
    smaller = with_fan_out.filter(in_short_prefix).selectExpr(
        "item_id", "crowd", "set_id AS one", "n_items", *_SIGNATURE_COLUMNS
    )
    other_signature = [f"{name} AS other_{name}" for name in _SIGNATURE_COLUMNS]
    larger = with_fan_out.selectExpr(
        "item_id",
        "crowd",
        "set_id AS other",
        "n_items AS other_items",
        *other_signature,
    )

    pairs = fan_out_join(larger, smaller, ["item_id"], "one", F.col("crowd"))
    is_smaller = F.expr(
        "n_items < other_items OR (n_items = other_items AND one < other)"
    )
    # Each item flips one signature bit, so the Hamming distance is a lower bound on the symmetric difference size.
    hamming_distance = sum(
        F.expr(f"bit_count({name} ^ other_{name})") for name in _SIGNATURE_COLUMNS
    )
    is_candidate = _is_within_share(
        hamming_distance, max_diff_share, "n_items + other_items"
    )
    is_candidate &= _is_within_share("other_items", 1 / min_overlap, "n_items")
    return materialize(
        pairs.filter(is_smaller & is_candidate)
        .select("one", "other", "n_items", "other_items")
        .distinct()
    )


def _with_rarer_counts(items: DataFrame) -> DataFrame:
    """Add `n_rarer`, the number of items in the same set that fall in a strictly lower frequency bucket.

    There are only a few thousand buckets, so the running total's window partition is small even for the largest set.
    """
    bucket = F.floor(4 * F.log2(F.count("*"))) * _TIE_BREAKS + F.pmod(
        F.xxhash64("item_id"), F.lit(_TIE_BREAKS)
    )
    item_buckets = materialize_if_large(
        items.groupBy("item_id").agg(bucket.alias("grade"))
    )
    bucketed = materialize_if_large(lookup_join(items, item_buckets, "item_id"))
    window = (
        Window.partitionBy("set_id")
        .orderBy("grade")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = bucketed.groupBy("set_id", "grade").agg(
        F.zeroifnull(F.sum(F.count("*")).over(window)).alias("n_rarer")
    )
    return lookup_join(bucketed, counts, ["set_id", "grade"])


def _verified(
    candidates: DataFrame, items: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return (one, other, overlap) for the candidates whose exact Jaccard similarity is at least `min_overlap`."""
    expanded = fan_out_join(
        candidates,
        items.withColumnRenamed("set_id", "one"),
        ["one"],
        "item_id",
        F.col("n_items"),
    )
    other_set_items = items.selectExpr("set_id AS other", "item_id")
    shared_items = lookup_join(
        expanded, other_set_items, ["other", "item_id"], "left_semi", costly=True
    )
    pairs = shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("n_both"))
    pairs = pairs.withColumn("n_either", F.expr("n_items + other_items - n_both"))
    matches = pairs.filter(_is_within_share("n_either", 1 / min_overlap, "n_both"))
    return matches.selectExpr("one", "other", "n_both / n_either AS overlap")


def _summarize_user_matches(
    users: DataFrame, sets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Expand set-level matches into per-user statistics. Users with identical sets match with an overlap of 1."""
    edges = matches.selectExpr(
        "stack(2, one, other, other, one) AS (set_id, partner)", "overlap"
    )
    match_stats = (
        lookup_join(edges, sets.selectExpr("set_id AS partner", "n_users"), "partner")
        .groupBy("set_id")
        .agg(
            F.sum("n_users").alias("n_others"),
            F.expr("min_by(partner, struct(-overlap, partner))").alias("closest_id"),
            F.max("overlap").alias("overlap"),
        )
    )
    linked = (
        sets.drop(*_SIGNATURE_COLUMNS)
        .join(match_stats, "set_id", "left")
        .filter("n_users > 1 OR n_others > 0")
    )
    linked = materialize(
        relabel_nodes(
            linked.withColumn("label", F.col("set_id")),
            "label",
            find_connected_components(matches),
        )
    )
    groups = linked.groupBy("label").agg(
        F.min("set_id").alias("group_id"), F.sum("n_users").alias("group_size")
    )
    return lookup_join(
        users.select("user_id", "set_id"),
        lookup_join(linked, groups, "label"),
        "set_id",
        "inner",
    ).selectExpr(
        "user_id",
        "n_items",
        "n_users - 1 + zeroifnull(n_others) AS n_matches",
        "if(user_id = set_id, coalesce(twin_id, closest_id), set_id) AS closest_user_id",
        "if(n_users > 1, 1D, overlap) AS overlap",
        "group_id",
        "group_size",
    )


def _is_within_share(count: Column | str, share: Fraction, total_expr: str) -> Column:
    """Test count <= share * total_expr using integer arithmetic, so a pair exactly at the threshold matches."""
    count = F.col(count) if isinstance(count, str) else count
    return count * share.denominator <= F.expr(total_expr) * share.numerator
