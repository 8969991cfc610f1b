"""DuckDB SQL equivalents of the queries in ``queries.runs``."""

from dimtide.queries.sql_fragments import (
    DIFFERS_EMPTY,
    NOW,
    RECORD_COLUMNS,
    expand_template,
    first_row_per_group,
)

NEXT_SCHEDULED_RUNS = f"""
SELECT run_id, deployment, task_name, run_state, scheduled_time, {NOW} AS checked_at,
    date_diff('second', {NOW}, scheduled_time) AS next_run_seconds,
    row_number() OVER (
        PARTITION BY deployment ORDER BY completed_time DESC NULLS FIRST, scheduled_time, run_id
    ) AS list_position
FROM task_runs
WHERE run_state = 'SCHEDULED'
"""

TASK_RUN_HEALTH = """
WITH parsed AS (
    SELECT *,
        if(run_state = 'SUCCEEDED', coalesce(message LIKE 'error:%', false), NULL) AS hides_error,
        regexp_extract(
            if(run_state = 'SUCCEEDED', message, ''),
            '^updated=([0-9]{1,9}) inserted=([0-9]{1,9})$', ['updated', 'inserted']
        ) AS reported
    FROM task_runs
)
SELECT deployment, task_name, count(*) AS runs, count(*) FILTER (NOT hides_error) AS succeeded,
    count(*) FILTER (run_state = 'FAILED') AS failed,
    count(*) FILTER (run_state = 'SKIPPED') AS skipped,
    count(*) FILTER (hides_error) AS hidden_failures,
    count(*) FILTER (completed_time > started_time + INTERVAL 60 SECOND) AS overruns,
    coalesce(sum(nullif(reported.updated, '')::BIGINT), 0)::BIGINT AS rows_updated,
    coalesce(sum(nullif(reported.inserted, '')::BIGINT), 0)::BIGINT AS rows_inserted,
    max(completed_time) FILTER (NOT hides_error) AS last_success
FROM parsed
GROUP BY deployment, task_name
"""

TASK_SCHEDULE_GAPS = """
SELECT *, date_sub('minute', gap_start, gap_end) - 1 AS missed_runs
FROM (
    SELECT *,
        lead(gap_start) OVER (PARTITION BY deployment, task_name ORDER BY gap_start) AS gap_end
    FROM (SELECT DISTINCT deployment, task_name, scheduled_time AS gap_start FROM task_runs)
)
WHERE gap_end >= gap_start + INTERVAL 120 SECOND
"""

TASK_STAGING_RACES = f"""
WITH spans AS (
    SELECT *, coalesce(completed_time, {NOW}) AS ended FROM task_runs
    WHERE task_name IN ('scd1_merge', 'scd3_merge', 'scd4_current') AND started_time IS NOT NULL
)
SELECT a.run_id AS run_id_a, b.run_id AS run_id_b, deployment, a.task_name AS task_a,
    b.task_name AS task_b, greatest(a.started_time, b.started_time) AS overlap_start,
    least(a.ended, b.ended) AS overlap_end
FROM spans a JOIN spans b USING (deployment)
WHERE a.run_id < b.run_id AND a.task_name <> b.task_name AND overlap_start < overlap_end
"""


def _merge(name: str, table: str, current_ids: str, load_time_op: str) -> str:
    """Build CTEs that merge selected loads into ``table``, tracking current version IDs and counts."""
    rows = f"(SELECT * FROM customer_raw WHERE load_time {load_time_op} TIMESTAMP '2024-02-01')"
    staged = first_row_per_group(rows, "customer_id", "row_seq DESC")
    return f"""{name}_changes AS (
        SELECT s.customer_id, {expand_template("s.@")}, t.customer_id IS NOT NULL AS updated
        FROM {staged} s LEFT JOIN {table} t ON s.customer_id = t.customer_id
        WHERE t.customer_id IS NULL OR {DIFFERS_EMPTY}
    ), {name} AS (
        SELECT {RECORD_COLUMNS} FROM {name}_changes UNION ALL SELECT {RECORD_COLUMNS}
        FROM {table} t ANTI JOIN {staged} s ON s.customer_id = t.customer_id AND {DIFFERS_EMPTY}
    ), {name}_merge AS (
        SELECT if(EXISTS {rows}, 'SUCCEEDED', 'SKIPPED'),
            count(*) FILTER (updated), count(*) FILTER (NOT updated)
        FROM {name}_changes
    ), {name}_closed AS (
        FROM {current_ids} SEMI JOIN (FROM {name}_changes WHERE updated) USING (customer_id)
    ), {name}_current AS (
        (FROM {current_ids} EXCEPT ALL FROM {name}_closed)
        UNION ALL SELECT DISTINCT customer_id FROM {name}_changes
    ), {name}_history AS (
        SELECT if(count(*) > 0, 'SUCCEEDED', 'SKIPPED'), (SELECT count(*) FROM {name}_closed),
            count(DISTINCT customer_id)
        FROM {name}_changes
    )"""


LIVE_RUN_LOG = f"""
WITH stored AS (SELECT customer_id FROM customer_history WHERE is_current),
{_merge("early", "customer_dim", "stored", "<")}, {_merge("late", "early", "early_current", ">=")}
SELECT 'scd2_history' AS task_name, {NOW} + INTERVAL 3 MINUTE AS scheduled_time,
    'SCHEDULED' AS run_state, NULL::BIGINT AS rows_updated, NULL::BIGINT AS rows_inserted,
    40::BIGINT AS next_run_seconds
UNION ALL SELECT 'scd1_merge', {NOW}, *, NULL FROM early_merge
UNION ALL SELECT 'scd2_history', {NOW}, *, NULL FROM early_history
UNION ALL SELECT 'scd1_merge', {NOW} + INTERVAL 1 MINUTE, *, NULL FROM late_merge
UNION ALL SELECT 'scd1_merge', {NOW} + INTERVAL 2 MINUTE, 'SKIPPED', 0, 0, NULL
UNION ALL SELECT 'scd2_history', {NOW} + INTERVAL 2 MINUTE, *, NULL FROM late_history
"""
