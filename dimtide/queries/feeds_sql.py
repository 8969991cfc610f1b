"""DuckDB SQL equivalents of the queries in ``queries.feeds``."""

from dimtide.queries.sql_fragments import (
    DIFFERS_EMPTY,
    DIFFERS_STRICT,
    LAST_EDITS,
    ATTRIBUTES_ASC,
    NOW,
    RECORD_COLUMNS,
    expand_template,
)

SNAPSHOT_CHANGE_FEED = f"""
WITH remaining AS (
    SELECT *, 'DELETE' AS change_action FROM (FROM customer_dim EXCEPT ALL FROM customer_snapshot)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM customer_snapshot EXCEPT ALL FROM customer_dim)
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, change_action ORDER BY update_timestamp, {ATTRIBUTES_ASC}
    ) AS place
    FROM remaining
)
SELECT * EXCLUDE (place),
    customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id, place) = 2
        AS change_is_update
FROM numbered
"""

MERGE_CHANGE_FEED = f"""
WITH updates AS (
    SELECT t AS before, s AS after
    FROM (SELECT *, row_number() OVER () AS row_id FROM customer_dim) t
    JOIN customer_raw s ON s.customer_id = t.customer_id AND {DIFFERS_EMPTY}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_seq DESC) = 1
)
SELECT {RECORD_COLUMNS}, {NOW} AS update_timestamp, 'INSERT' AS change_action, false AS change_is_update
FROM customer_raw ANTI JOIN customer_dim USING (customer_id)
UNION ALL
SELECT before.customer_id, {expand_template("before.@")}, before.update_timestamp, 'DELETE', true FROM updates
UNION ALL
SELECT after.customer_id, {expand_template("after.@")}, {NOW}, 'INSERT', true FROM updates
"""

NET_CHANGE_FEED = f"""
WITH changes AS (
    SELECT t AS before, s AS after, t.update_timestamp IS NOT NULL AS was, dml_type <> 'D' AS stays
    FROM {LAST_EDITS} s LEFT JOIN customer_dim t USING (customer_id)
    WHERE dml_type = 'D' OR {DIFFERS_STRICT}
        OR t.update_timestamp IS DISTINCT FROM s.update_timestamp
)
SELECT before.*, 'DELETE' AS change_action, stays AS change_is_update FROM changes WHERE was
UNION ALL
SELECT after.customer_id, {expand_template("after.@")}, after.update_timestamp, 'INSERT', was
FROM changes WHERE stays
"""

FEED_SLICE_COUNTS = """
SELECT slice_name, count(change_row_id) AS feed_rows, count(DISTINCT customer_id) AS customers,
    count(change_row_id) FILTER (customer_id IS NULL) AS null_ids,
    min(update_timestamp) AS first_stamp, max(update_timestamp) AS last_stamp
FROM (
    VALUES ('insert', 'INSERT', false), ('update_new', 'INSERT', true),
        ('update_old', 'DELETE', true), ('delete', 'DELETE', false)
) slices (slice_name, change_action, change_is_update)
LEFT JOIN customer_changes USING (change_action, change_is_update)
GROUP BY slice_name
"""

FEED_ATTRIBUTE_CHANGES = expand_template(
    """
    SELECT change_row_id, '@' AS attribute, s.customer_id, t.@ AS old_value, s.@ AS new_value,
        s.update_timestamp AS changed_at
    FROM customer_changes t JOIN customer_changes s USING (change_row_id, change_is_update)
    WHERE change_is_update AND t.change_action = 'DELETE' AND s.change_action = 'INSERT'
        AND t.@ IS DISTINCT FROM s.@
    """,
    "UNION ALL",
)

_MATCHING_VERSION = (
    "SELECT 1 FROM customer_history h WHERE h.customer_id = f.customer_id"
)
_MATCHING_DELETE = """SELECT 1 FROM customer_changes d
    WHERE d.customer_id = f.customer_id AND d.change_action = 'DELETE'"""
_IS_NEW = "change_action = 'INSERT' AND NOT change_is_update"
_HAZARDS = {
    "null_id": "customer_id IS NULL",
    "start_taken": f"""change_action = 'INSERT'
        AND EXISTS ({_MATCHING_VERSION} AND start_time = f.update_timestamp)""",
    "late": f"""change_action = 'INSERT'
        AND EXISTS ({_MATCHING_VERSION} AND is_current AND start_time > f.update_timestamp)""",
    "second_current": f"""{_IS_NEW}
        AND EXISTS ({_MATCHING_VERSION} AND is_current) AND NOT EXISTS ({_MATCHING_DELETE})""",
    "readded": f"{_IS_NEW} AND EXISTS ({_MATCHING_DELETE} AND NOT d.change_is_update)",
    "nothing_to_close": f"""change_action = 'DELETE' AND customer_id IS NOT NULL
        AND NOT EXISTS ({_MATCHING_VERSION} AND is_current)""",
}
FEED_HAZARD_AUDIT = "UNION ALL".join(f"""
    SELECT change_row_id, change_action, '{hazard}' AS hazard, customer_id
    FROM customer_changes f WHERE {condition}
    """ for hazard, condition in _HAZARDS.items())

FEED_APPLY_TO_REPLICA = f"""
(
    SELECT * FROM customer_dim
    EXCEPT ALL
    SELECT {RECORD_COLUMNS}, update_timestamp FROM customer_changes WHERE change_action = 'DELETE'
)
UNION ALL
SELECT {RECORD_COLUMNS}, update_timestamp FROM customer_changes WHERE change_action = 'INSERT'
"""

FEED_CONSUME_AND_RESET = """
WITH steps (step_no, step_kind, since, until) AS (
    VALUES (1, 'peek', '-infinity', '2024-01-15'), (2, 'consume', '-infinity', '2024-01-15'),
        (3, 'consume', '2024-01-15', '2024-01-15'), (4, 'reset', '2024-01-15', '2024-02-01'),
        (5, 'peek', '2024-02-01', '2024-02-15'), (6, 'consume', '2024-02-01', '2024-03-01')
), pending AS (
    SELECT step_no, step_kind, count(DISTINCT edit_id) AS pending_edits,
        count(DISTINCT customer_id) AS pending_customers
    FROM steps LEFT JOIN customer_edits
        ON received_at >= since::TIMESTAMP AND received_at < until::TIMESTAMP
    GROUP BY step_no, step_kind
)
SELECT *, (sum(if(step_kind = 'consume', pending_edits, 0)) OVER (ORDER BY step_no))::BIGINT
    AS delivered_total
FROM pending
"""

STREAM_EDIT_RATES = """
SELECT date_trunc('hour', update_timestamp) AS hour_start, dml_type, count(*) AS edit_count,
    count(*) FILTER (lag_seconds > 60) AS late_count, max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT DISTINCT *, date_diff('second', update_timestamp, received_at) AS lag_seconds
    FROM customer_edits
)
GROUP BY hour_start, dml_type
"""
