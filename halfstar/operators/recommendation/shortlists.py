"""Exact top-k unrated items per user, without scoring the full user-item cross join.

An item's undamped score depends on the user only through their mean rating. Users are bucketed into *bands* by mean,
and within each band the score is linear in the mean. A band's top n items are its *reference items* at depth n.
If a user has at least k unrated reference items, any item that ranks below all reference items at both band bounds
can be pruned, because it also ranks below them everywhere in between. The depth doubles with each *tier*, and each
item is assigned to the first tier that cannot prune it. Most users need only the first tier, regardless of catalog size.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scoring import (
    DECIMALS,
    ranking_order,
    damp_prediction,
    to_rating,
)
from halfstar.functions.validity import MAX_RATING, MIN_RATING, PAIR_KEYS
from halfstar.plans.joins import KeyDistribution, fan_out_join, lookup_join
from halfstar.plans.ranking import with_row_numbers, top_k
from halfstar.plans.scratch import materialize

# At a mean of exactly 1 or 5, about half of all items tie. Those means get dedicated bands, and narrow adjacent bands
# keep the ties from affecting other users.
_BAND_EDGES = (
    MIN_RATING,
    1.000001,
    1.001,
    2.0,
    3.0,
    3.5,
    4.0,
    4.5,
    4.999,
    4.999999,
    MAX_RATING,
)
_BANDS = [(MIN_RATING, MIN_RATING), *pairwise(_BAND_EDGES), (MAX_RATING, MAX_RATING)]
# Synthetic band with no users. All items have the same score in it, so they are ordered by id.
_ID_ORDERED_BAND = len(_BANDS)
_BAND_KEYS = ["band", "list_name"]

_FIRST_DEPTH_BITS = 3
_COUNTED_TIERS = 6
_MAX_DEPTH_IN_ONE_TASK = 1 << 14
_MAX_CARRIED_RATINGS = 1 << 12
# Scores that differ by more than the margin never tie in a ranking; scores within epsilon are treated as equal.
_TIE_MARGIN = 2 * 10.0**-DECIMALS
_FLOAT_EPSILON = 1e-14


def compute_band_depths(users: DataFrame, k: int) -> dict[int, int]:
    """Map each band in `users` to a depth that leaves even its most active user `k` unrated reference items."""
    return dict(
        users.groupBy(_band(F.col("mean_rating"))).agg(F.max("n_ratings") + k).collect()
    )


def build_shortlists(
    items: DataFrame, depths: Mapping[int, int] | None = None
) -> DataFrame:
    """Assign (list_name, item_id, deviation, factor) rows to a `tier` in each `band` and materialize the result.

    With `depths` from `compute_band_depths`, the result is much smaller but valid only for the corresponding users.
    """
    band_scores = _score_items_by_band(
        items, range(len(_BANDS)) if depths is None else sorted(depths)
    )
    ranked = _rank_within_bands(band_scores.drop("deviation", "factor"), depths)
    reference_items = ranked.select(
        *_BAND_KEYS,
        "item_id",
        "low",
        "high",
        _depth_to_tier(F.col("place")).alias("tier"),
    )
    if depths is not None:
        reference_items = truncate_shortlists(
            reference_items,
            {**depths, _ID_ORDERED_BAND: max(depths.values(), default=1)},
        )
    # The thresholds are small enough to broadcast: one row per list, band and tier.
    candidates = band_scores.filter(F.col("band") != _ID_ORDERED_BAND).join(
        F.broadcast(_compute_tier_thresholds(materialize(reference_items))), _BAND_KEYS
    )
    viable_by_item = candidates.filter(_is_viable_candidate()).groupBy(
        *_BAND_KEYS, "item_id", "deviation", "factor"
    )
    return materialize(viable_by_item.agg(F.min("tier").alias("tier")))


def truncate_shortlists(shortlists: DataFrame, depths: Mapping[int, int]) -> DataFrame:
    """Filter `shortlists` to the bands in `depths` and the tiers needed to reach each band's depth."""
    depth_by_band = F.lit([depths.get(band, 1) for band in range(_ID_ORDERED_BAND + 1)])
    return shortlists.filter(
        F.col("band").isin(list(depths))
        & (F.col("tier") <= _depth_to_tier(F.get(depth_by_band, "band")))
    )


def get_top_unrated_items(
    shortlists: DataFrame,
    list_names: Sequence[str],
    users: DataFrame,
    rated_pairs: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top `k` unrated items per user and list as (list_name, user_id, rank, item_id, score).

    `users` has columns (user_id, n_ratings, mean_rating). `rated_pairs` holds the pairs to exclude and must contain at
    most `n_ratings` per user. Rated items are attached to each user as an array before the shortlist join, so the
    candidates are limited to `k` before any shuffle. Only users with too many ratings for an array need an anti join.
    """
    min_tiers = shortlists.groupBy("item_id").agg(F.min("tier").alias("tier"))
    exclusions = lookup_join(
        rated_pairs.select(*PAIR_KEYS),
        min_tiers,
        KeyDistribution(rated_pairs, "item_id"),
        "inner",
    )
    is_heavy = F.zeroifnull("n_ratings") > _MAX_CARRIED_RATINGS
    heavy_users = users.filter(is_heavy)
    if heavy_users.isEmpty():
        candidates = _score_candidates(
            shortlists, list_names, _with_last_tier(users, exclusions, k, carry=True)
        )
    else:
        light_exclusions, heavy_exclusions = (
            lookup_join(exclusions, heavy_users.select("user_id"), "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        candidates = _score_candidates(
            shortlists,
            list_names,
            _with_last_tier(users.filter(~is_heavy), light_exclusions, k, carry=True),
        )
        heavy_candidates = _score_candidates(
            shortlists,
            list_names,
            _with_last_tier(heavy_users, heavy_exclusions, k, carry=False),
        )
        candidates = candidates.unionByName(
            heavy_candidates.join(
                heavy_exclusions.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti"
            )
        )
    ranked = top_k(candidates, k, ["user_id", "list_name"], ranking_order())
    return ranked.select("list_name", "user_id", "rank", "item_id", "score")


def _score_candidates(
    shortlists: DataFrame, list_names: Sequence[str], users: DataFrame
) -> DataFrame:
    """Return (list_name, user_id, item_id, score) up to each user's `last_tier`, excluding the items in `carried`."""
    user_tiers = users.select(
        "user_id",
        "mean_rating",
        "carried",
        _band(F.col("mean_rating")).alias("band"),
        F.explode(F.sequence(F.lit(0), "last_tier")).alias("tier"),
    )
    user_tiers = user_tiers.withColumn(
        "carried", F.filter("carried", lambda item: item.tier <= F.col("tier")).item_id
    )
    user_tiers = user_tiers.withColumn("list_name", F.explode(F.lit(list(list_names))))
    score = damp_prediction(
        to_rating(F.col("deviation"), F.col("mean_rating")), F.col("factor")
    )
    return (
        fan_out_join(
            user_tiers,
            shortlists,
            [*_BAND_KEYS, "tier"],
            "item_id",
            _depth(F.col("tier")),
        )
        .filter("array_contains(carried, item_id) IS NOT TRUE")
        .select("list_name", *PAIR_KEYS, score.alias("score"))
    )


def _with_last_tier(
    users: DataFrame, exclusions: DataFrame, k: int, *, carry: bool
) -> DataFrame:
    """Add a `last_tier` that guarantees `k` unrated reference items, and collect rated items in `carried` if `carry`.

    Rated items are counted for the first few tiers. Deeper tiers assume the worst case, in which every item the user
    has rated is a reference item.
    """
    tiers = range(_COUNTED_TIERS)
    excluded_counts = F.array(
        *[F.count_if(F.col("tier") <= tier) for tier in tiers]
    ).alias("n_taken")
    excluded_items = F.collect_set(
        F.when(F.lit(carry), F.struct("tier", "item_id"))
    ).alias("carried")
    user_exclusions = exclusions.groupBy("user_id").agg(excluded_counts, excluded_items)
    sufficient_tiers = [
        F.when(F.zeroifnull(F.col("n_taken")[tier]) + k <= _depth(F.lit(tier)), tier)
        for tier in tiers
    ]
    last_tier = F.coalesce(*sufficient_tiers, _depth_to_tier(F.col("n_ratings") + k))
    return users.join(user_exclusions, "user_id", "left").withColumn(
        "last_tier", last_tier
    )


def _band(mean_rating: Column) -> Column:
    """Return the index in `_BANDS` for a user's mean rating."""
    return (mean_rating > MIN_RATING).cast("int") + sum(
        (mean_rating >= edge).cast("int") for edge in _BAND_EDGES[1:]
    )


def _depth(tier: Column) -> Column:
    """Return the number of reference items for a tier: 8 at tier 0, 16 at tier 1 and so on."""
    return F.pow(F.lit(2), tier + _FIRST_DEPTH_BITS)


def _depth_to_tier(depth: Column) -> Column:
    """Return the first tier whose depth is at least `depth`."""
    return F.greatest(F.length(F.bin(depth - 1)) - _FIRST_DEPTH_BITS, F.lit(0))


def _score_items_by_band(items: DataFrame, bands: Iterable[int]) -> DataFrame:
    """Score each item at the `low` bound, `high` bound and `middle` of each band, without applying the score floor."""
    band_literals = [
        f"({band}, {_BANDS[band][0]}D, {_BANDS[band][1]}D)" for band in bands
    ]
    band_literals.append(f"({_ID_ORDERED_BAND}, double(NULL), double(NULL))")
    bound_scores = {
        bound: F.zeroifnull(
            F.col("factor") * to_rating(F.col("deviation"), F.col(bound))
        )
        for bound in ("low", "high")
    }
    item_bands = items.selectExpr(
        "*", f"inline(array({', '.join(band_literals)})) AS (band, low, high)"
    )
    return item_bands.withColumns(bound_scores).withColumn(
        "middle", F.expr("(low + high) / 2")
    )


def _rank_within_bands(
    band_scores: DataFrame, depths: Mapping[int, int] | None
) -> DataFrame:
    """Add each item's rank within its band and list as `place`, covering every tier that `depths` requires."""
    if (
        depths is None
        or (max_depth := max(depths.values(), default=1)) > _MAX_DEPTH_IN_ONE_TASK
    ):
        return with_row_numbers(band_scores, ranking_order("middle"), by=_BAND_KEYS)
    tier_aligned_depth = 1 << max((max_depth - 1).bit_length(), _FIRST_DEPTH_BITS)
    return top_k(
        band_scores, tier_aligned_depth, _BAND_KEYS, ranking_order("middle")
    ).withColumnRenamed("rank", "place")


def _compute_tier_thresholds(reference_items: DataFrame) -> DataFrame:
    """Compute the thresholds an item must reach to outrank a reference item, per list, band and tier.

    `bar_low` and `bar_high` are the minimum reference scores, and `tie_id` is the largest reference item id within the
    tie margin of either. `floor_id` is the nth smallest item id, where n is the number of reference items.
    """
    cumulative_window = Window.partitionBy(*_BAND_KEYS).orderBy("tier")
    min_scores = reference_items.groupBy(*_BAND_KEYS, "tier").agg(
        F.min("low").alias("low"), F.min("high").alias("high")
    )
    min_scores = min_scores.select(
        *_BAND_KEYS,
        "tier",
        *[
            F.min(bound).over(cumulative_window).alias(f"bar_{bound}")
            for bound in ("low", "high")
        ],
    )
    thresholds = (
        reference_items.withColumnRenamed("tier", "own_tier")
        .join(F.broadcast(min_scores), _BAND_KEYS)
        .filter(
            f"own_tier <= tier AND least(low - bar_low, high - bar_high) <= {_TIE_MARGIN}"
        )
        .groupBy(*min_scores.columns)
        .agg(F.max("item_id").alias("tie_id"))
    )
    floor_id = F.max(F.when(F.col("band") == _ID_ORDERED_BAND, F.col("tie_id")))
    return thresholds.withColumn(
        "floor_id", floor_id.over(Window.partitionBy("list_name", "tier"))
    )


def _is_viable_candidate() -> Column:
    """Return whether the item is a reference item or can outrank one.

    It can do so by score, or by the id tie-breaker when the scores are equal or both are floored to 1.
    """
    score_margin = F.expr("greatest(low - bar_low, high - bar_high)")
    wins_tie = (score_margin >= -_TIE_MARGIN) & F.expr("item_id <= tie_id")
    is_floored = F.least("bar_low", "bar_high") <= MIN_RATING + _TIE_MARGIN
    return (
        (score_margin > _FLOAT_EPSILON)
        | wins_tie
        | (is_floored & F.expr("item_id <= floor_id"))
    )
