"""DuckDB SQL equivalents of the queries in ``queries.histories``."""

from dimtide.queries.sql_fragments import (
    ATTRIBUTES,
    DIFFERS_EMPTY,
    DIFFERS_STRICT,
    ATTRIBUTES_DESC,
    LAST_PER_LOAD,
    LAST_STAGED,
    ATTRIBUTES_ASC,
    NOW,
    OPEN_END_TIME,
    RECORD_COLUMNS,
    expand_template,
    first_row_per_group,
    end_time_as_string,
)

_LATEST_FIRST = f"update_timestamp DESC, {ATTRIBUTES_DESC}"
_LAST_EDIT_PER_TIMESTAMP = first_row_per_group(
    "customer_edits", "customer_id, update_timestamp", "edit_id DESC"
)


def _revised_history_sql(
    closed_at: str, new_versions: str, history: str = "customer_history"
) -> str:
    """Build SQL that closes rows of ``history`` (aliased ``t``) and appends ``new_versions``.

    Each row is closed at ``closed_at``, or left unchanged if that expression is null.
    """
    return end_time_as_string(f"""
    SELECT {RECORD_COLUMNS}, start_time, coalesce(closed_at, end_time) AS end_time,
        is_current AND closed_at IS NULL AS is_current
    FROM (SELECT *, ({closed_at}) AS closed_at FROM {history} t)
    UNION ALL ({new_versions})
    """)


def _version_columns_sql(
    start_col: str, order_by: str, partition_by: str = "customer_id"
) -> str:
    """Build SQL for the validity columns, ending each version when the next in its partition starts."""
    next_start = (
        f"lead({start_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return f"""{start_col} AS start_time, coalesce({next_start}, {OPEN_END_TIME}) AS end_time,
        {next_start} IS NULL AS is_current"""


_NEW_ROWS = f"""(
    SELECT {RECORD_COLUMNS}, update_timestamp AS start_time, 'I' AS dml_type, change_is_update
    FROM customer_changes WHERE change_action = 'INSERT'
)"""
_REPLACED = """(
    SELECT DISTINCT customer_id, start_time, if(change_is_update, 'U', 'D') AS dml_type,
        change_is_update
    FROM customer_history JOIN customer_changes USING (customer_id)
    WHERE is_current AND change_action = 'DELETE'
)"""
_CLOSED_NOW = f"""
SELECT customer_id, start_time, {NOW} AS end_time, false AS is_current, dml_type FROM {_REPLACED}
"""
_VERSION_ORDER = f"start_time, dml_type DESC, {ATTRIBUTES_ASC}"

_TYPE2_CHANGES = f"""
SELECT DISTINCT {RECORD_COLUMNS}, {_version_columns_sql("start_time", _VERSION_ORDER, "customer_id, change_is_update")},
    dml_type
FROM (
    SELECT * FROM {_NEW_ROWS} WHERE NOT change_is_update
    UNION ALL BY NAME SELECT DISTINCT * FROM {_NEW_ROWS} WHERE change_is_update
    UNION ALL BY NAME SELECT * FROM {_REPLACED} WHERE change_is_update
)
UNION ALL BY NAME {_CLOSED_NOW} WHERE NOT change_is_update
"""

_TYPE4_CHANGES = f"""
SELECT DISTINCT {RECORD_COLUMNS}, start_time, {OPEN_END_TIME} AS end_time, true AS is_current, dml_type
FROM {_NEW_ROWS}
UNION ALL BY NAME {_CLOSED_NOW}
"""


def _apply_change_set_sql(changes: str) -> str:
    return _revised_history_sql(
        f"""SELECT min(s.end_time) FROM ({changes}) s
        WHERE s.customer_id = t.customer_id AND s.start_time = t.start_time AND dml_type <> 'I'""",
        f"""SELECT * EXCLUDE (dml_type)
        FROM ({changes}) ANTI JOIN customer_history USING (customer_id, start_time)
        WHERE dml_type = 'I'""",
    )


SCD2_CHANGE_SET = end_time_as_string(_TYPE2_CHANGES)
SCD4_CHANGE_SET = end_time_as_string(_TYPE4_CHANGES)
SCD2_HISTORY_RUN = _apply_change_set_sql(_TYPE2_CHANGES)
SCD4_HISTORY_RUN = _apply_change_set_sql(_TYPE4_CHANGES)

_IS_LATER_EDIT = """s.customer_id = t.customer_id
    AND (s.update_timestamp, s.edit_id) > (t.update_timestamp, t.edit_id)"""
_UPDATE_EDITS = "(SELECT * FROM customer_edits WHERE dml_type NOT IN ('I', 'D'))"
SCD2_HISTORY_SEVERAL_WRITES = f"""
WITH deletes AS (SELECT * FROM customer_edits WHERE dml_type = 'D'),
overwrites AS {first_row_per_group(_UPDATE_EDITS, "customer_id", "update_timestamp DESC, edit_id DESC")},
added AS (
    SELECT DISTINCT * FROM customer_edits t ANTI JOIN deletes s ON {_IS_LATER_EDIT}
    WHERE dml_type = 'I'
), customer_changes AS (
    SELECT t.*, 'INSERT' AS change_action, false AS change_is_update
    FROM added t ANTI JOIN overwrites s ON {_IS_LATER_EDIT}
    UNION ALL SELECT s.*, 'INSERT', false FROM added t JOIN overwrites s ON {_IS_LATER_EDIT}
    UNION ALL SELECT *, 'DELETE', false FROM deletes SEMI JOIN customer_dim USING (customer_id)
    UNION ALL
    SELECT s.*, unnest(['DELETE', 'INSERT']), true
    FROM overwrites s JOIN customer_dim t ON s.customer_id = t.customer_id
    ANTI JOIN deletes d ON d.customer_id = t.customer_id
    WHERE {DIFFERS_STRICT} OR s.update_timestamp <> t.update_timestamp
)
{SCD2_HISTORY_RUN}
"""

_INSERTS = "(SELECT * FROM customer_changes WHERE change_action = 'INSERT')"
_RESTAMPED = f"""(
    SELECT {RECORD_COLUMNS}, if(
        EXISTS (
            SELECT 1 FROM customer_history h
            WHERE h.customer_id = f.customer_id AND h.start_time >= f.update_timestamp
        ), {NOW}, update_timestamp
    ) AS start_time
    FROM {first_row_per_group(_INSERTS, "customer_id", "update_timestamp DESC, change_row_id DESC")} f
)"""
SCD2_HISTORY_RESTAMP = _revised_history_sql(
    f"""CASE WHEN is_current THEN coalesce(
        (SELECT s.start_time FROM {_RESTAMPED} s WHERE s.customer_id = t.customer_id),
        (SELECT DISTINCT {NOW} FROM customer_changes s
         WHERE s.customer_id = t.customer_id AND change_action = 'DELETE')
    ) END""",
    f"SELECT *, {OPEN_END_TIME}, true FROM {_RESTAMPED}",
)

_UPDATED_IDS = f"""(
    SELECT customer_id FROM customer_dim t JOIN {LAST_STAGED} s USING (customer_id)
    WHERE {DIFFERS_EMPTY}
)"""
_STORED_IDS = "(SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)"
STAGING_TO_SCD2_HISTORY = _revised_history_sql(
    f"CASE WHEN is_current AND customer_id IN {_UPDATED_IDS} THEN {NOW} END",
    f"""SELECT {RECORD_COLUMNS}, {NOW}, {OPEN_END_TIME}, true FROM {LAST_STAGED}
    WHERE customer_id IN {_UPDATED_IDS} OR customer_id NOT IN {_STORED_IDS}""",
)

STAGING_TO_SCD4_HISTORY = _revised_history_sql(
    f"""SELECT min(load_time) FROM (
        SELECT * FROM {LAST_PER_LOAD}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time) > 1
            OR customer_id IN {_STORED_IDS}
    ) s WHERE t.is_current AND s.customer_id = t.customer_id""",
    f"SELECT {RECORD_COLUMNS}, {_version_columns_sql('load_time', 'load_time')} FROM {LAST_PER_LOAD}",
)

STREAM_SCD2_FROM_EDITS = end_time_as_string(f"""
WITH changes AS (
    SELECT *, if(dml_type = 'D', NULL, [{ATTRIBUTES}]) AS outcome FROM {_LAST_EDIT_PER_TIMESTAMP}
    QUALIFY outcome IS DISTINCT FROM
        lag(outcome) OVER (PARTITION BY customer_id ORDER BY update_timestamp)
)
SELECT {RECORD_COLUMNS}, {_version_columns_sql("update_timestamp", "update_timestamp")}
FROM changes QUALIFY dml_type <> 'D'
""")

SCD2_LATE_SPLICE = _revised_history_sql(
    """SELECT min(update_timestamp) FROM customer_edits s WHERE s.customer_id = t.customer_id
        AND t.start_time <= update_timestamp AND update_timestamp < t.end_time""",
    f"""SELECT {RECORD_COLUMNS}, update_timestamp, coalesce(ends, {OPEN_END_TIME}), ends IS NULL
    FROM (
        SELECT *, least(
            (SELECT min(e.update_timestamp) FROM customer_edits e
             WHERE e.customer_id = s.customer_id AND e.update_timestamp > s.update_timestamp),
            (SELECT min(h.start_time) FROM customer_history h
             WHERE h.customer_id = s.customer_id AND h.start_time > s.update_timestamp)
        ) AS ends
        FROM {_LAST_EDIT_PER_TIMESTAMP} s WHERE dml_type <> 'D'
    )""",
)

_DEDUPED_SNAPSHOT = first_row_per_group(
    "customer_snapshot", "customer_id", _LATEST_FIRST
)
_MATCHES_CURRENT = (
    f"t.is_current AND s.customer_id = t.customer_id AND NOT {DIFFERS_STRICT}"
)
SNAPSHOT_TO_SCD2_HISTORY = _revised_history_sql(
    f"""CASE WHEN is_current AND customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM {_DEDUPED_SNAPSHOT} s WHERE {_MATCHES_CURRENT}) THEN {NOW} END""",
    f"""SELECT {RECORD_COLUMNS}, {NOW}, {OPEN_END_TIME}, true
    FROM {_DEDUPED_SNAPSHOT} s ANTI JOIN customer_history t ON {_MATCHES_CURRENT}""",
)

_ADDRESS = ["street", "city", "state", "country"]
_SAME_ADDRESS = expand_template("t.@ IS NOT DISTINCT FROM s.@", " AND ", _ADDRESS)
_CORRECTED = expand_template(
    "if(row_seq IS NULL, t.@, s.@) AS @", ", ", ["first_name", "last_name", "email"]
)
MIXED_TYPE1_TYPE2_MERGE = _revised_history_sql(
    f"""SELECT {NOW} FROM {LAST_STAGED} s
    WHERE t.is_current AND s.customer_id = t.customer_id AND NOT ({_SAME_ADDRESS})""",
    f"""SELECT {RECORD_COLUMNS}, {NOW}, {OPEN_END_TIME}, true FROM {LAST_STAGED} s ANTI JOIN customer_history t
        ON t.is_current AND s.customer_id = t.customer_id AND {_SAME_ADDRESS}""",
    f"""(SELECT t.* REPLACE ({_CORRECTED})
    FROM customer_history t LEFT JOIN {LAST_STAGED} s USING (customer_id))""",
)

HISTORY_SEED = end_time_as_string(f"""
SELECT * FROM customer_history
UNION ALL
SELECT {RECORD_COLUMNS}, update_timestamp, {OPEN_END_TIME}, true
FROM {first_row_per_group("customer_dim", "customer_id", _LATEST_FIRST)}
ANTI JOIN customer_history USING (customer_id)
""")

HISTORY_INFERRED_MEMBERS = end_time_as_string(f"""
SELECT * FROM customer_history
UNION ALL BY NAME
SELECT customer_id, bought AS start_time, coalesce(known, {OPEN_END_TIME}) AS end_time,
    known IS NULL AS is_current
FROM (SELECT customer_id, min(purchased_at) AS bought FROM purchases GROUP BY ALL)
LEFT JOIN (SELECT customer_id, min(start_time) AS known FROM customer_history GROUP BY ALL)
    USING (customer_id)
WHERE customer_id IS NOT NULL AND bought < coalesce(known, 'infinity')
""")

HISTORY_FROM_EDITS = end_time_as_string(f"""
SELECT edit_id, {RECORD_COLUMNS}, {_version_columns_sql("update_timestamp", "update_timestamp, edit_id")}
FROM (SELECT DISTINCT * FROM customer_edits WHERE customer_id IS NOT NULL)
QUALIFY dml_type <> 'D'
""")

_VERSION_WINDOW = f"PARTITION BY customer_id ORDER BY start_time, end_time, is_current, {ATTRIBUTES_ASC}"
HISTORY_COMPACTION = end_time_as_string(f"""
WITH marked AS (
    SELECT *, customer_id IS NOT NULL AND start_time <= lag(end_time) OVER ({_VERSION_WINDOW})
        AND [{ATTRIBUTES}] IS NOT DISTINCT FROM lag([{ATTRIBUTES}]) OVER ({_VERSION_WINDOW}) AS joins
    FROM (SELECT DISTINCT * FROM customer_history)
), runs AS (
    SELECT *, sum(if(joins, 0, 1)) OVER ({_VERSION_WINDOW}) AS run FROM marked
)
SELECT {RECORD_COLUMNS}, min(start_time) AS start_time, max(end_time) AS end_time,
    bool_or(is_current) AS is_current, count(*) AS versions_joined
FROM runs
GROUP BY {RECORD_COLUMNS}, run
""")

_NON_EMPTY = "(SELECT * FROM customer_history WHERE start_time < end_time)"
HISTORY_REPAIR = end_time_as_string(f"""
SELECT *, end_time = {OPEN_END_TIME} AS is_current
FROM (
    SELECT {RECORD_COLUMNS}, start_time,
        least(end_time, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time))
            AS end_time
    FROM {first_row_per_group(_NON_EMPTY, "customer_id, start_time", f"end_time DESC, {ATTRIBUTES_DESC}")}
)
""")

EVENT_STATE_HISTORY = end_time_as_string(f"""
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST) AS n
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY user_id, event_type ORDER BY n) AS island
    FROM numbered
), runs AS (
    SELECT user_id, event_type, min(n) AS first_n, min(ts) AS first_ts, count(*) AS event_count
    FROM islands GROUP BY user_id, event_type, island
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY first_n) AS version_no, event_type,
    {_version_columns_sql("first_ts", "first_n", "user_id")}, event_count
FROM runs
""")
