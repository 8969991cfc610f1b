"""DuckDB SQL equivalents of the queries in ``queries.tables``."""

from dimtide.queries.sql_fragments import (
    ATTRIBUTES,
    DIFFERS_EMPTY,
    ATTRIBUTES_DESC,
    LAST_STAGED,
    NOW,
    OPEN_END_TIME,
    RECORD_COLUMNS,
    expand_template,
    end_time_as_string,
)


def _reset_summary_sql(table: str, columns: str, rows_after: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE SELECT {columns} FROM {table}))
            AS column_names,
        count(*) AS rows_before, {rows_after} AS rows_after
    FROM {table}
    """


CREATE_AND_RESET_TABLES = f"""
{_reset_summary_sql("customer_dim", "*", "0")}
UNION ALL {_reset_summary_sql("customer_raw", RECORD_COLUMNS, "0")}
UNION ALL {_reset_summary_sql("customer_history", "*", "0")}
UNION ALL {_reset_summary_sql("customer_scd3", "*", "count(*)")}
"""

DML_INSERT_ROWS = f"""
SELECT * FROM customer_dim
UNION ALL BY NAME
SELECT {RECORD_COLUMNS}, {NOW} AS update_timestamp FROM customer_raw
UNION ALL BY NAME
SELECT 223136 AS customer_id, 'Tavrel' AS first_name, 'Ondaquil' AS last_name,
    TIMESTAMP '2024-02-29 12:00:00' AS update_timestamp
"""

DML_UPDATE_WHERE = f"""
SELECT * REPLACE (
    nullif(state, '') AS state,
    if(country = 'Velmora', 'New Velmora', country) AS country,
    if(country = 'Velmora', {NOW}, update_timestamp) AS update_timestamp
)
FROM customer_dim
"""

DML_DELETE_WHERE = """
SELECT * FROM customer_dim
WHERE (customer_id = 73 OR (country = 'Tarquel' AND email LIKE '%.invalid')) IS NOT TRUE
"""

DML_TO_SCD2_HISTORY = end_time_as_string(f"""
WITH stored AS (
    SELECT *, is_current AND customer_id IN (
        SELECT customer_id FROM customer_dim WHERE country IN ('Velmora', 'Tarquel')
    ) AS closes
    FROM customer_history
), renamed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {ATTRIBUTES_DESC}) = 1 AS wins
    FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM customer_dim WHERE country = 'Velmora')
)
SELECT {RECORD_COLUMNS}, start_time, if(closes, {NOW}, end_time) AS end_time,
    if(closes, false, is_current) AS is_current
FROM stored
UNION ALL BY NAME
SELECT * EXCLUDE (wins) REPLACE ('New Velmora' AS country), {NOW} AS start_time,
    if(wins, {OPEN_END_TIME}, {NOW}) AS end_time, wins AS is_current
FROM renamed
UNION ALL BY NAME
SELECT 223136 AS customer_id, 'Tavrel' AS first_name, {NOW} AS start_time, {OPEN_END_TIME} AS end_time,
    true AS is_current
""")

TABLE_ROW_COUNTS = expand_template(
    """
    SELECT '@' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (customer_id IS NULL) AS null_ids
    FROM @
    """,
    "UNION ALL",
    [
        "customer_raw",
        "customer_dim",
        "customer_scd3",
        "customer_changes",
        "customer_history",
    ],
)

UNIQUE_CUSTOMER_IDS = """
SELECT customer_id, 1::BIGINT AS row_count FROM customer_dim
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
"""

DUPLICATE_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT [{ATTRIBUTES}]) AS variants,
    min(update_timestamp) AS first_stamp, max(update_timestamp) AS last_stamp
FROM customer_dim
GROUP BY customer_id
HAVING row_count > 1
"""

CUSTOMER_LOOKUP = end_time_as_string(f"""
SELECT * FROM (
    SELECT 'customer_history' AS source_table, * FROM customer_history
    UNION ALL BY NAME
    SELECT 'customer_dim' AS source_table, {RECORD_COLUMNS}, update_timestamp AS start_time
    FROM customer_dim
    UNION ALL BY NAME
    SELECT 'customer_changes' AS source_table, {RECORD_COLUMNS}, update_timestamp AS start_time,
        change_action, change_is_update
    FROM customer_changes
)
WHERE customer_id IN (0, 72, 73, 223136)
""")

SQL_VIEWS_FOLLOW_WRITES = f"""
WITH updated AS (
    SELECT customer_id FROM customer_dim t JOIN {LAST_STAGED} s USING (customer_id)
    WHERE {DIFFERS_EMPTY}
), inserted AS (SELECT customer_id FROM {LAST_STAGED} ANTI JOIN customer_dim USING (customer_id)),
changed AS (FROM updated UNION FROM inserted),
versions AS (
    SELECT *, is_current AND coalesce(customer_id IN (FROM updated), false) AS ends
    FROM customer_history
), change_set AS (
    SELECT customer_id, true FROM changed
    UNION ALL SELECT customer_id, false FROM versions WHERE ends GROUP BY customer_id, start_time
), seen (object_name, stages, customer_id, is_current) AS (
    SELECT 'customer_raw', [1], customer_id, NULL::BOOLEAN FROM customer_raw
    UNION ALL SELECT 'customer_scd3', [1, 2, 3], customer_id, NULL FROM customer_scd3
    UNION ALL SELECT 'customer_dim', [1, 2, 3], customer_id, NULL FROM customer_dim
    UNION ALL SELECT 'customer_dim', [2, 3], customer_id, NULL FROM inserted
    UNION ALL SELECT 'customer_history', [1, 2], customer_id, is_current FROM versions
    UNION ALL SELECT 'customer_history', [3], customer_id, is_current AND NOT ends FROM versions
    UNION ALL SELECT 'customer_history', [3], customer_id, true FROM changed
    UNION ALL SELECT 'customer_table_changes', [2], customer_id, NULL
        FROM (FROM updated UNION ALL FROM updated UNION ALL FROM inserted)
    UNION ALL SELECT 'v_customer_change_data', [2], * FROM change_set
    UNION ALL SELECT 'v_customer_change_data_scd4', [2], * FROM change_set
), objects (object_name, has_flag) AS (
    VALUES ('customer_raw', false), ('customer_scd3', false), ('customer_dim', false),
        ('customer_table_changes', false), ('customer_history', true),
        ('v_customer_change_data', true), ('v_customer_change_data_scd4', true)
)
SELECT stage_no, o.object_name, count(stages) AS row_count,
    count(DISTINCT customer_id) AS customers,
    if(has_flag, count(*) FILTER (is_current), NULL) AS current_rows
FROM (SELECT *, unnest([1, 2, 3]) AS stage_no FROM objects) o
LEFT JOIN seen ON seen.object_name = o.object_name AND list_contains(stages, stage_no)
GROUP BY stage_no, o.object_name, has_flag
"""
