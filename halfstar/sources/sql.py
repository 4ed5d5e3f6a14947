"""DuckDB reference queries that define the readers' expected output in tests."""


def _trim_sql(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def _parse_decimal_sql(field: str) -> str:
    return rf"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast({field} AS DOUBLE) END"


PARSED_LINES = f"""
line_fields AS (
    SELECT file_role, [{_trim_sql("x")} FOR x IN string_split(coalesce(raw_line, ''), chr(9))] AS f FROM rating_lines),
line_values AS (
    SELECT file_role, {_parse_integer_sql("f[1]")} AS u, {_parse_integer_sql("f[2]")} AS i, {_parse_decimal_sql("f[3]")} AS r,
           u IS NOT NULL AND i IS NOT NULL AND r IS NOT NULL AS whole
    FROM line_fields),
parsed_lines AS (
    SELECT file_role,
           CASE WHEN NOT whole THEN 'malformed' WHEN r BETWEEN 1 AND 5 THEN 'ok' ELSE 'out_of_range' END AS status,
           if(whole, u, NULL) AS user_id, if(whole, i, NULL) AS item_id, if(whole, r, NULL) AS rating
    FROM line_values),
delivered AS (SELECT file_role, user_id, item_id, rating FROM parsed_lines WHERE status = 'ok')"""

_UNQUOTED_FIELD = _trim_sql("""replace(x[2:-2], '""', '"')""")

PARSED_SHEET = rf"""
sheet_split AS (
    SELECT [{_trim_sql("x")}
            FOR x IN regexp_extract_all(raw_line || ',', '([\x00-\x20]*"(?:[^"]|"")*"[\x00-\x20]*|[^,]*),', 1)] AS raw
    FROM (SELECT regexp_replace(raw_line, '[\r\n]', ' ', 'g') AS raw_line FROM sheet_lines)
    WHERE {_trim_sql("raw_line")} <> ''),
sheet_fields AS (
    SELECT [if(regexp_full_match(x, '"(?:[^"]|"")*"'), {_UNQUOTED_FIELD}, x) FOR x IN raw] AS f FROM sheet_split),
sheet_values AS (
    SELECT {_parse_integer_sql("f[1]")} AS item_id, nullif(f[2], '') AS title, {_parse_decimal_sql("f[3]")} AS r,
           coalesce(len(f) = 3 AND item_id IS NOT NULL AND (f[3] = '' OR r BETWEEN 1 AND 5), false) AS sound
    FROM sheet_fields),
sheet AS (SELECT item_id, title, if(sound, r, NULL) AS rating, NOT sound AS malformed FROM sheet_values),
sheet_rated AS (SELECT 944::BIGINT AS user_id, item_id, rating FROM sheet WHERE rating IS NOT NULL),
sheet_unrated AS (
    SELECT 944::BIGINT AS user_id, item_id, min(title) AS title
    FROM sheet WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(rating) = 0)"""

DELIVERED_RATINGS = (
    f"WITH {PARSED_LINES} SELECT user_id, item_id, rating FROM delivered"
)
SHEET_RATINGS = f"WITH {PARSED_SHEET} SELECT * FROM sheet_rated"
SHEET_CANDIDATES = f"WITH {PARSED_SHEET} SELECT user_id, item_id FROM sheet_unrated"
SHEET_TITLES = f"WITH {PARSED_SHEET} SELECT item_id, title FROM sheet_unrated"
