"""DuckDB SQL reference implementations of the data quality queries, used by the tests."""

from halfstar.functions.sql import TEST, TRAIN

CHECK_FILE_LINE_COUNTS = """
SELECT file_name, coalesce(n, 0) AS actual_lines, expected_lines, coalesce(actual_lines = expected_lines, false) AS ok
FROM (SELECT file_name, count(*) AS n FROM rating_lines GROUP BY ALL) FULL JOIN file_manifest USING (file_name)"""

CHECK_SHEETS = """
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS times FROM sheet_entries),
sheets AS (
    SELECT user_id, count(*) AS n_entries,
           count(DISTINCT item_id) FILTER (rating BETWEEN 1 AND 5) AS n_rated,
           count(*) FILTER (item_id IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_bad,
           count(DISTINCT item_id) FILTER (times > 1) AS n_repeated,
           count(DISTINCT item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS n_unknown,
           coalesce(user_id IN (SELECT user_id FROM ratings), false) AS id_taken
    FROM entries GROUP BY user_id)
SELECT *, n_rated >= 20 AND n_bad = 0 AND n_repeated = 0 AND NOT id_taken AS ok FROM sheets"""

AUDIT_RATINGS = """
WITH pairs AS (SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
counts (problem, n_rows) AS (
    SELECT 'null_user', count(*) - count(user_id) FROM ratings
    UNION ALL SELECT 'null_item', count(*) - count(item_id) FROM ratings
    UNION ALL SELECT 'null_rating', count(*) - count(rating) FROM ratings
    UNION ALL SELECT 'null_time', count(*) - count(rated_at) FROM ratings
    UNION ALL SELECT 'out_of_range', count(*) FILTER (rating NOT BETWEEN 1 AND 5) FROM ratings
    UNION ALL SELECT 'unknown_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM pairs)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS row_share FROM counts"""

AUDIT_HOLDOUT_SPLIT = f"""
WITH {TRAIN}, {TEST},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_seen, item_id IN (SELECT item_id FROM train) AS item_seen,
           EXISTS (FROM train WHERE train.user_id = test.user_id AND train.item_id = test.item_id) AS leaked
    FROM test)
SELECT user_seen, item_seen, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(*) FILTER (leaked) AS n_leaked
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS cases (user_seen, item_seen)
LEFT JOIN marked USING (user_seen, item_seen) GROUP BY ALL"""

_PAIR_MEANS = f"{TRAIN}, voices AS (SELECT user_id, item_id, avg(rating) AS voice FROM train GROUP BY ALL)"

REPEAT_VOTE_IMPACT = f"""
WITH {_PAIR_MEANS}
SELECT item_id, n_ratings, n_raters, mean_rating, fair_mean, mean_rating - fair_mean AS shift
FROM (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL)
JOIN (SELECT item_id, count(*) AS n_raters, avg(voice) AS fair_mean FROM voices GROUP BY ALL) USING (item_id)
WHERE n_ratings > n_raters"""

SUSPECT_RATERS = f"""
WITH {_PAIR_MEANS},
distances AS (
    SELECT user_id, abs(voice - avg(voice) OVER other_raters) AS distance FROM voices
    WINDOW other_raters AS (
        PARTITION BY item_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)),
habits AS (
    SELECT user_id, count(*) AS n_ratings, count(*) - count(DISTINCT item_id) AS n_repeats,
           avg((rating IN (1, 5))::INT) AS extreme_share
    FROM train GROUP BY ALL)
SELECT *, n_repeats >= 2 AND extreme_share >= 0.9 AND round(coalesce(dissent, 0), 9) >= 1 AS is_suspect
FROM habits JOIN (SELECT user_id, avg(distance) AS dissent FROM distances GROUP BY ALL) USING (user_id)"""

RATING_BURSTS = f"""
WITH {TRAIN},
dated AS (SELECT *, rated_at::DATE AS day FROM train WHERE rated_at IS NOT NULL),
days AS (SELECT item_id, day, count(*) AS n FROM dated GROUP BY ALL),
burst_days AS (
    SELECT item_id, day, day - (row_number() OVER (PARTITION BY item_id ORDER BY day))::INT AS burst FROM days AS own
    WHERE n >= 10 AND day >= (SELECT min(day) + 28 FROM days) AND n * 28 >= 5 * (
        SELECT coalesce(sum(n), 0) FROM days WHERE item_id = own.item_id AND own.day - day BETWEEN 1 AND 28)),
normal AS (
    SELECT item_id, avg(rating) AS normal_mean FROM dated ANTI JOIN burst_days USING (item_id, day) GROUP BY ALL)
SELECT item_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, normal_mean
FROM dated JOIN burst_days USING (item_id, day) LEFT JOIN normal USING (item_id) GROUP BY item_id, burst, normal_mean"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {TRAIN},
links AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_items FROM (SELECT DISTINCT user_id, item_id FROM train)
    QUALIFY n_items >= 20),
matches AS (
    SELECT a.user_id, a.n_items, b.user_id AS partner, count(*) / (a.n_items + b.n_items - count(*)) AS overlap
    FROM links AS a JOIN links AS b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, a.n_items, b.user_id, b.n_items HAVING 9 * count(*) >= 4 * (a.n_items + b.n_items)),
reach AS (
    SELECT user_id, user_id AS member FROM matches
    UNION SELECT reach.user_id, partner FROM reach JOIN matches ON member = matches.user_id),
grouped AS (SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
SELECT user_id, n_items, count(*) AS n_matches, first(partner ORDER BY overlap DESC, partner) AS closest_user_id,
       max(overlap) AS overlap, group_id, group_size
FROM matches JOIN grouped USING (user_id) GROUP BY user_id, n_items, group_id, group_size"""
