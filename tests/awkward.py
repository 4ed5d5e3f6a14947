"""Edge-case rows for every input table. All data here, including the malformed lines, is synthetic.

The data is skewed: one user, one movie and one timestamp each account for about a third of the rows. It also has
min and max 64-bit ids, users who only rate 1 or only rate 5, nulls and NaN wherever allowed, and many exact ties.
"""

import math
import random

from tests.build import at

HOT_USER, HOT_ITEM = 7, 47
USERS = [*range(1, 41), 944, -3, 2**32 + 1, 2**63 - 1, -(2**63)]
ITEMS = [*range(1, 61), -8, 2**32 + 1, 2**63 - 1]
NEW_USERS, NEW_ITEMS = [901, 902, 903], [801, 802]

_VALID_RATINGS = [1.0, 1.5, 2.0, 3.0, 3.25, 4.0, 4.0, 4.5, 5.0, 5.0]
_INVALID_RATINGS = [0.0, -1.0, 5.5, 99.0, math.nan, math.inf]
_TITLES = [
    "Same Name (2001)",
    "Same Name (2001)",
    None,
    "",
    " Padded ",
    'Comma, "Quote"',
    "レタ (2007)",
    "Éclair",
]
_BAD_LINES = [
    None,
    "",
    "user\titem\trating\ttime",
    "1,2,3",
    "1\t2",
    "1\t2\t",
    "1\t2\t4.",
    "1\t2\t.5",
    "1\t2\t4e0",
    "1\t2\tNaN",
    "1.0\t2\t4",
    "٣\t2\t4",
    "9223372036854775808\t2\t4",
    "1\t2\t0.99",
    "1\t2\t-4",
    " +003 \t\x01-8\x1f\t 4.50 \r",
    '5\t6\t3\t"unclosed\textra',
]
_EDGE_CASE_SHEET_LINES = [
    "id,title,rating",
    None,
    "",
    "  ",
    '801,"Never, Rated (2020)",',
    '802,"The ""Quoted"" One",',
    "4,Unquoted, Comma (1995),4",
    "5,No Third Field",
    "6,Word,great",
    "7,Too High,6",
    " 8 , Padded , 4.5 \r",
    "9,,",
    "10,Another Title,",
    "3,Listed Again,2",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    ratings = _ratings(rng)
    holdout = _generate_holdout(rng)
    changes = _generate_changes(rng)
    lines = _generate_rating_lines(rng)
    sheet_lines = [
        f"{item},Title {item},{rng.choice(_VALID_RATINGS) if item % 3 == 0 else ''}"
        for item in ITEMS
    ]
    return {
        "ratings": ratings,
        "holdout_ratings": holdout,
        "rating_lines": lines,
        "file_manifest": [
            ("train-0", sum(row[1] == "train-0" for row in lines)),
            ("train-1", 1),
            ("test-0", None),
        ]
        + [("never-came", 5), ("empty", 0), ("TEST-1", 3)],
        "movies": [(item, rng.choice(_TITLES)) for item in [*ITEMS[4:], *NEW_ITEMS]],
        "sheet_lines": list(enumerate([*sheet_lines, *_EDGE_CASE_SHEET_LINES])),
        "sheet_entries": _generate_sheet_entries(rng),
        "rating_changes": changes,
        "score_requests": _generate_requests(rng, changes),
        "outside_scores": _generate_scores(rng, holdout),
        "method_timings": _generate_timings(rng),
    }


class _RandomDataGenerator(random.Random):
    def user(self, *extra_ids: int) -> int:
        return HOT_USER if self.random() < 1 / 3 else self.choice([*USERS, *extra_ids])

    def item(self, *extra_ids: int) -> int:
        return HOT_ITEM if self.random() < 1 / 3 else self.choice([*ITEMS, *extra_ids])

    def stars(self) -> float:
        return self.choice(_INVALID_RATINGS if self.random() < 0.04 else _VALID_RATINGS)

    def with_nulls(self, *row: object) -> tuple:
        return tuple(None if self.random() < 0.03 else value for value in row)


def _ratings(rng: _RandomDataGenerator) -> list[tuple]:
    def random_time():
        return (
            at(days=-61)
            if rng.random() < 1 / 3
            else at(days=-rng.randrange(1, 150), hours=rng.randrange(2))
        )

    rows = [
        rng.with_nulls(rng.user(), rng.item(), rng.stars(), random_time())
        for _ in range(1500)
    ]
    rows += [(101, item, 5.0, random_time()) for item in (1, 9, 20)] + [
        (102, item, 1.0, random_time()) for item in (5, 6, 47)
    ]
    rows += [
        (103, item, rng.choice(_VALID_RATINGS), random_time())
        for item in [*ITEMS[:-2], *NEW_ITEMS[:1]]
    ]
    disconnected_rows = [
        (201, 301, 4.0, at(days=-900)),
        (202, 301, 2.0, None),
        (202, 302, 5.0, at(days=200_000)),
    ]
    return [*rows, *disconnected_rows, *[(HOT_USER, HOT_ITEM, 5.0, at(days=-61))] * 200]


def _generate_holdout(rng: _RandomDataGenerator) -> list[tuple]:
    pairs = {
        (rng.user(*NEW_USERS, 101, 102), rng.item(*NEW_ITEMS)) for _ in range(400)
    } | {(901, 802)}
    return [
        (*pair, rng.stars(), *rng.with_nulls(at(days=-1))) for pair in sorted(pairs)
    ]


def _generate_rating_lines(rng: _RandomDataGenerator) -> list[tuple]:
    lines = [
        f"{rng.user()}\t{rng.item()}\t{rng.choice(_VALID_RATINGS)}\t881250949"
        for _ in range(700)
    ] + _BAD_LINES * 2
    splits = [rng.choice(["train", "train", "train", "test"]) for _ in lines]
    return [
        (line_id, f"{split}-{line_id % 2}", split, line)
        for line_id, (split, line) in enumerate(zip(splits, lines))
    ]


def _generate_sheet_entries(rng: _RandomDataGenerator) -> list[tuple]:
    users = [NEW_USERS[0], *NEW_USERS, HOT_USER]
    rows = [
        (rng.choice(users), *rng.with_nulls(rng.item(*NEW_ITEMS), rng.stars()))
        for _ in range(80)
    ]
    rows += [(rng.choice(users), rng.item(*NEW_ITEMS), None) for _ in range(80)]
    fully_rated_sheet = [
        (910, item, rng.choice(_VALID_RATINGS)) for item in range(1, 21)
    ]
    return [
        *rows,
        *fully_rated_sheet,
        (911, 5, None),
        (911, 802, None),
        (912, None, None),
    ]


def _generate_changes(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for change_id in range(500):
        change_type = rng.choices(["rate", "remove", "skip", "Rate"], [16, 3, 1, 1])[0]
        hours = 12 * rng.randrange(-4, 20)
        delay = rng.choice([-1, 0, 0, 24, 24.001, 500])
        changed_at = at(days=-61) if rng.random() < 0.1 else at(hours=hours)
        change = rng.with_nulls(
            rng.user(*NEW_USERS),
            rng.item(*NEW_ITEMS),
            change_type,
            rng.stars(),
            changed_at,
        )
        rows.append((change_id, *change, at(hours=hours + delay)))
    return rows + rng.choices(rows, k=80)


def _generate_requests(rng: _RandomDataGenerator, changes: list[tuple]) -> list[tuple]:
    pairs = [
        rng.with_nulls(rng.user(*NEW_USERS), rng.item(*NEW_ITEMS)) for _ in range(200)
    ]
    pairs += [change[1:3] for change in changes[:200]]
    return [
        (request_id, *pair, at(hours=12 * rng.randrange(-4, 22)))
        for request_id, pair in enumerate(pairs)
    ]


def _generate_scores(rng: _RandomDataGenerator, holdout: list[tuple]) -> list[tuple]:
    valid_pairs = [
        (user, item) for user, item, rating, _ in holdout if 1 <= rating <= 5
    ]
    rows = [("whole", *pair, rng.choice(_VALID_RATINGS)) for pair in valid_pairs]
    rows += [
        ("Whole ", *pair, rng.uniform(-1, 8))
        for pair in [valid_pairs[0], *valid_pairs[:-1]]
    ]
    rows += [
        ("messy", *rng.with_nulls(rng.user(), rng.item(*NEW_ITEMS), rng.stars()))
        for _ in range(300)
    ]
    return [*rows, ("silent", 1, 1, math.nan), ("silent", None, 1, 3.0)]


def _generate_timings(rng: _RandomDataGenerator) -> list[tuple]:
    methods = ["global", "user_mean", "item_mean", "baseline", "Baseline"]
    durations = [None, math.nan, math.inf, 0.0, 10.5, 250.0, 3e9]
    rows = [
        (rng.randrange(4), rng.choice(methods), rng.choice(durations))
        for _ in range(100)
    ]
    rows += [
        (7, "global", 0.0),
        (7, "baseline", 5.0),
        (8, "baseline", None),
        (9, "global", 2.0),
    ]
    return [(timing_id, *row) for timing_id, row in enumerate(rows)]
