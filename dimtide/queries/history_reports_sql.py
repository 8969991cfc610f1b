"""DuckDB SQL equivalents of the queries in ``queries.history_reports`` that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from dimtide.queries.sql_fragments import (
    DIFFERS_STRICT,
    ATTRIBUTES_DESC,
    OPEN_END_TIME,
    VERSION_PRECEDENCE,
    RECORD_COLUMNS,
    expand_template,
    first_row_per_group,
    end_time_as_string,
)

HISTORY_CURRENT_ROWS = end_time_as_string(
    "SELECT * FROM customer_history WHERE is_current"
)

HISTORY_CLOSED_ROWS = end_time_as_string(f"""
SELECT *, date_diff('second', start_time, nullif(end_time, {OPEN_END_TIME})) AS valid_seconds
FROM customer_history WHERE NOT is_current
""")


def _state_as_of_sql(as_of_date: str) -> str:
    active_versions = f"(FROM customer_history WHERE start_time <= '{as_of_date}' AND '{as_of_date}' < end_time)"
    return f"SELECT {RECORD_COLUMNS}, start_time FROM {first_row_per_group(active_versions, 'customer_id', VERSION_PRECEDENCE)}"


def _change_rows_sql(action: str, as_of_date: str, comparison_date: str) -> str:
    return f"""
    SELECT t.* RENAME (start_time AS update_timestamp), '{action}' AS change_action,
        s.customer_id IS NOT NULL AS change_is_update
    FROM ({_state_as_of_sql(as_of_date)}) t LEFT JOIN ({_state_as_of_sql(comparison_date)}) s ON s.customer_id = t.customer_id
    WHERE s.customer_id IS NULL OR {DIFFERS_STRICT}
    """


DIMENSION_AS_OF = _state_as_of_sql("2023-07-01")

HISTORY_CHANGES_BETWEEN = f"""
{_change_rows_sql("DELETE", "2023-01-01", "2023-07-01")}
UNION ALL
{_change_rows_sql("INSERT", "2023-07-01", "2023-01-01")}
"""

_LAST_OF_DAY = f"start_time DESC, end_time DESC, is_current DESC, {ATTRIBUTES_DESC}"
HISTORY_DATE_RANGES = f"""
SELECT {RECORD_COLUMNS}, start_time::DATE AS start_date,
    coalesce(
        next_start::DATE - 1, if(is_current, {OPEN_END_TIME}, greatest(start_time, end_time))::DATE
    ) AS end_date,
    next_start IS NULL AND is_current AS is_active
FROM (
    SELECT *, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time) AS next_start
    FROM {first_row_per_group("customer_history", "customer_id, start_time::DATE", _LAST_OF_DAY)}
)
"""

_CURRENT = "(FROM customer_history WHERE is_current)"
SCD3_FROM_HISTORY = f"""
SELECT c.customer_id, c.email, c.start_time AS current_since, h.email AS previous_email,
    h.start_time AS previous_start
FROM {first_row_per_group(_CURRENT, "customer_id", "start_time DESC, email DESC NULLS LAST")} c
LEFT JOIN customer_history h ON h.customer_id = c.customer_id AND h.start_time < c.start_time
    AND h.email IS DISTINCT FROM c.email
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id ORDER BY h.start_time DESC, h.email DESC NULLS LAST
) = 1
"""

HISTORY_INTEGRITY_AUDIT = f"""
WITH reached AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY customer_id ORDER BY start_time, end_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM customer_history WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (start_time < reach) AS overlap_count,
    count(*) FILTER (start_time > reach) AS gap_count,
    count(*) FILTER (end_time <= start_time) AS empty_count,
    count(*) - count(DISTINCT start_time) AS repeated_starts,
    count(*) FILTER (is_current <> (end_time = {OPEN_END_TIME})) AS flag_errors
FROM reached
GROUP BY customer_id
HAVING current_versions > 1
    OR overlap_count + gap_count + empty_count + repeated_starts + flag_errors > 0
"""

HISTORY_DIMENSION_RECONCILE = f"""
WITH counted AS (
    SELECT customer_id, count(update_timestamp) AS dimension_rows,
        count(start_time) AS current_versions
    FROM (FROM customer_dim UNION ALL BY NAME {_CURRENT})
    WHERE customer_id IS NOT NULL GROUP BY customer_id
), compared AS (
    SELECT customer_id, bool_or({DIFFERS_STRICT}) AS values_differ,
        bool_or(update_timestamp <> start_time) AS time_differs
    FROM customer_dim t JOIN {_CURRENT} s USING (customer_id) GROUP BY customer_id
)
SELECT counted.*, CASE
    WHEN dimension_rows = 0 THEN 'not_in_dimension'
    WHEN (customer_id IN (SELECT customer_id FROM customer_history)) IS NOT TRUE THEN 'no_history'
    WHEN current_versions = 0 THEN 'no_current'
    WHEN dimension_rows > 1 OR current_versions > 1 THEN 'ambiguous'
    WHEN values_differ THEN 'values_differ'
    WHEN time_differs THEN 'time_differs'
END AS finding
FROM counted LEFT JOIN compared USING (customer_id)
WHERE finding IS NOT NULL
"""

_MONTHLY = """(
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)
        AS months (moment)
    JOIN customer_history ON start_time <= moment AND moment < end_time
)"""
MONTHLY_CUSTOMER_COUNTS = f"""
SELECT moment::DATE AS month_start, country, count(*) AS customers
FROM {first_row_per_group(_MONTHLY, "customer_id, moment", VERSION_PRECEDENCE)}
GROUP BY ALL
"""

_VERSIONS_WITH_COUNTRY = "(FROM customer_history WHERE country <> '')"
CUSTOMER_MOVE_FLOWS = f"""
SELECT year(start_time)::INT AS move_year, from_country, country AS to_country, count(*) AS moves,
    count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY start_time) AS from_country
    FROM {first_row_per_group(_VERSIONS_WITH_COUNTRY, "customer_id, start_time", "end_time DESC, country DESC")}
)
WHERE from_country <> country
GROUP BY ALL
"""

ATTRIBUTE_CHANGE_COUNTS = f"""
WITH steps AS (
    SELECT customer_id, start_time,
        list_distinct([{expand_template("if(@ IS DISTINCT FROM lag(@) OVER earlier, '@', NULL)")}]) AS changed
    FROM {first_row_per_group("customer_history", "customer_id, start_time", VERSION_PRECEDENCE)}
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY start_time)
    QUALIFY row_number() OVER earlier > 1
)
SELECT date_trunc('month', start_time)::DATE AS month_start, attribute, count(*) AS change_count,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest(if(len(changed) = 0, ['none'], changed)) AS attribute FROM steps)
GROUP BY ALL
"""

LINKED_CUSTOMER_IDS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address
    FROM customer_history WHERE customer_id IS NOT NULL
), personal AS (
    SELECT * FROM held WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 10
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN personal a ON a.customer_id = r.other JOIN personal b USING (address)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
"""
