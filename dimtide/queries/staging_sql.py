"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.staging``."""

from dimtide.queries.sql_fragments import (
    ATTRIBUTES,
    DIFFERS_EMPTY,
    DIFFERS_PLAIN,
    DIFFERS_STRICT,
    LAST_STAGED,
    RECORD_COLUMNS,
    expand_template,
)

STAGING_LATEST_ROWS = f"""
SELECT {RECORD_COLUMNS}, row_seq, load_time, staged_rows, loads
FROM {LAST_STAGED}
JOIN (
    SELECT customer_id, count(*) AS staged_rows, count(DISTINCT load_time) AS loads
    FROM customer_raw GROUP BY customer_id
) USING (customer_id)
"""

STAGING_CONFLICTS = f"""
SELECT load_time, customer_id, count(*) AS staged_rows, count(DISTINCT [{ATTRIBUTES}]) AS variants,
    concat_ws(',', {expand_template("if(count(DISTINCT [@]) > 1, '@', NULL)")}) AS conflicting_columns
FROM customer_raw
WHERE customer_id IS NOT NULL
GROUP BY load_time, customer_id
HAVING variants > 1
"""

STAGING_PROFILE = expand_template(
    """
    SELECT load_time, '@' AS attribute, count(*) AS staged_rows,
        count(*) FILTER (@ IS NULL) AS null_values, count(*) FILTER (@ = '') AS empty_values,
        count(*) FILTER (@ LIKE ' %' OR @ LIKE '% ') AS padded_values,
        count(DISTINCT @) AS distinct_values, max(length(@))::INT AS max_length
    FROM customer_raw GROUP BY load_time
    """,
    "UNION ALL",
)

_MERGE_SIZES = f"""
SELECT
    (SELECT count(*) FROM customer_raw) AS rows_staged,
    (
        SELECT count(*) FROM customer_dim t
        SEMI JOIN customer_raw s ON s.customer_id = t.customer_id AND {DIFFERS_EMPTY}
    ) AS rows_updated,
    (SELECT count(*) FROM customer_dim) AS rows_stored,
    (SELECT count(*) FROM customer_raw ANTI JOIN customer_dim USING (customer_id)) AS rows_inserted
"""
SCD1_MERGE_COUNTS = f"""
SELECT rows_staged, rows_updated, rows_stored - rows_updated AS rows_unchanged, rows_inserted,
    rows_stored + rows_inserted AS rows_after
FROM ({_MERGE_SIZES})
"""

CHANGE_PREDICATE_FLAGS = f"""
SELECT row_seq, customer_id, count(*) AS matched_rows, bool_or({DIFFERS_PLAIN}) AS differs_plain,
    bool_or({DIFFERS_EMPTY}) AS differs_empty, bool_or({DIFFERS_STRICT}) AS differs_strict
FROM customer_raw s JOIN customer_dim t USING (customer_id)
GROUP BY row_seq, customer_id
"""
