"""A small ratings dataset with expected results that can be verified by hand. The global mean is 3.5.

user   item 1   2   3   4   5   6    mean
   1        5   3   4                4
   2        4   1       4            3
   3        5       5                5
   4            1                    1
   5        3               4        3.5
   6                            3    3
"""

TRAIN = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (1, 3, 4.0),
    (2, 1, 4.0),
    (2, 2, 1.0),
    (2, 4, 4.0),
    (3, 1, 5.0),
    (3, 3, 5.0),
    (4, 2, 1.0),
    (5, 1, 3.0),
    (5, 5, 4.0),
    (6, 6, 3.0),
]

# User 9 and item 9 are cold-start cases: neither appears in TRAIN.
TEST = [
    (1, 4, 5.0),
    (5, 2, 2.0),
    (2, 3, 3.0),
    (3, 4, 4.0),
    (4, 1, 2.0),
    (9, 1, 4.0),
    (1, 9, 3.0),
    (9, 9, 1.0),
]

PREDICTIONS = {
    "constant": [3.0] * 8,
    "global": [3.5] * 8,
    "user_mean": [4.0, 3.5, 3.0, 5.0, 1.0, 3.5, 4.0, 3.5],
    "item_mean": [4.0, 5 / 3, 4.5, 4.0, 4.25, 4.25, 3.5, 3.5],
    "baseline": [4.5, 43 / 18, 3.0, 5.0, 2.3, 3.9875, 7.5, 8.75],
    "baseline_cold_zero": [4.5, 43 / 18, 3.0, 5.0, 2.3, 3.9875, 4.0, 3.5],
}

EXPECTED_MAE = {
    method: sum(
        abs(rating - prediction)
        for (_, _, rating), prediction in zip(TEST, predictions, strict=True)
    )
    / len(TEST)
    for method, predictions in PREDICTIONS.items()
}

# Items 7 and 8 have no ratings.
SHEET_LINES = ["1,A,", "2,B,2", "3,C,", "4,D,", "5,E,4", "6,F,", "7,G,", "8,H,"]

SHEET_RECOMMENDATIONS = [
    ("plain", 1, 7, "G", 69 / 7),
    ("plain", 2, 8, "H", 69 / 7),
    ("plain", 3, 4, "D", 4.0),
    ("plain", 4, 1, "A", 3.65),
    ("plain", 5, 3, "C", 3.0),
    ("popular", 1, 4, "D", 4 * 0.25**0.0625),
    ("popular", 2, 1, "A", 3.65),
    ("popular", 3, 3, "C", 3 * 0.5**0.0625),
    ("popular", 4, 6, "F", 3 * 0.25**0.0625),
]


def to_rating_lines(ratings: list[tuple]) -> list[str]:
    """Format (user, item, rating) tuples as tab-separated ratings file lines with a fixed timestamp."""
    return [f"{user}\t{item}\t{rating}\t881250949" for user, item, rating in ratings]


def to_rating_rows(ratings: list[tuple]) -> list[tuple]:
    """Convert (user, item, rating) tuples to ratings table rows with a null timestamp."""
    return [(*rating, None) for rating in ratings]
