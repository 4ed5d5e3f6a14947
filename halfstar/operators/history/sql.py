"""DuckDB reference SQL for testing the rating maintenance queries."""

from halfstar.functions.sql import CHANGES, VALID_RATING_FILTER, TRAIN

APPEND_SHEET_RATINGS = f"""
SELECT user_id, item_id, rating, 'history' AS origin FROM ratings WHERE {VALID_RATING_FILTER}
UNION ALL SELECT user_id, item_id, rating, 'sheet' FROM sheet_entries WHERE {VALID_RATING_FILTER}"""

LATEST_RATINGS = f"""
WITH {TRAIN}
SELECT user_id, item_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions FROM train
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

UPSERT_RATING_CHANGES = f"""
WITH {TRAIN}, {CHANGES},
records AS (
    SELECT user_id, item_id, rating, rated_at, NULL::BIGINT AS change_id, 'rate' AS change_kind FROM train
    UNION ALL SELECT user_id, item_id, rating, changed_at, change_id, change_kind FROM changes)
SELECT user_id, item_id, rating, rated_at, change_id FROM records
QUALIFY change_kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, change_id DESC NULLS LAST, rating DESC)"""
