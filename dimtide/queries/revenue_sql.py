"""DuckDB SQL equivalents of the queries in ``queries.revenue``."""

from dimtide.queries.sql_fragments import (
    ATTRIBUTES,
    ATTRIBUTES_ASC,
    NOW,
    OPEN_END_TIME,
    VERSION_PRECEDENCE,
    expand_template,
    first_row_per_group,
)

_PURCHASES = "(SELECT DISTINCT * FROM purchases)"
_PIT_JOIN_CONDITION = "h.customer_id = p.customer_id AND start_time <= purchased_at AND purchased_at < end_time"
_REVENUE = "coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue"
_LOCATION = ("country", "state", "city")

PIT_JOIN_PURCHASES = f"""
SELECT p.*, {ATTRIBUTES}, start_time AS version_start
FROM {_PURCHASES} p LEFT JOIN customer_history h ON {_PIT_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY {VERSION_PRECEDENCE}) = 1
"""

PIT_REVENUE_BY_LOCATION = f"""
SELECT year(purchased_at)::INT AS purchase_year, country, state, city, count(*) AS purchase_count,
    count(DISTINCT customer_id) AS customers, {_REVENUE}
FROM ({PIT_JOIN_PURCHASES})
GROUP BY ALL
"""

_CURRENT_CUSTOMERS = first_row_per_group(
    "customer_dim", "customer_id", "update_timestamp DESC, country DESC NULLS LAST"
)
REVENUE_AS_WAS_VS_AS_IS = f"""
SELECT p.country AS country_then, d.country AS country_now, count(*) AS purchase_count, {_REVENUE}
FROM ({PIT_JOIN_PURCHASES}) p LEFT JOIN {_CURRENT_CUSTOMERS} d USING (customer_id)
GROUP BY ALL
"""

PIT_UNMATCHED_PURCHASES = f"""
SELECT p.*, CASE
    WHEN p.customer_id IS NULL THEN 'null_id'
    WHEN purchased_at IS NULL THEN 'null_time'
    WHEN first_start IS NULL THEN 'unknown_customer'
    WHEN purchased_at < first_start THEN 'before_first'
    WHEN purchased_at >= last_end THEN 'after_last'
    ELSE 'gap'
END AS reason
FROM (FROM {_PURCHASES} p ANTI JOIN customer_history h ON {_PIT_JOIN_CONDITION}) p
LEFT JOIN (
    SELECT customer_id, min(start_time) AS first_start, max(end_time) AS last_end
    FROM customer_history GROUP BY customer_id
) USING (customer_id)
"""


def _last_edit_sql(prefix: str, condition: str) -> str:
    location_columns = expand_template(
        f"if(dml_type = 'D', NULL, @) AS {prefix}_@", ", ", _LOCATION
    )
    return f"""(
        SELECT purchase_id, edit_id AS {prefix}_edit_id, {location_columns}
        FROM {_PURCHASES} p JOIN customer_edits USING (customer_id)
        WHERE update_timestamp <= purchased_at AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY purchase_id ORDER BY update_timestamp DESC, edit_id DESC
        ) = 1
    )"""


_KNOWN = expand_template("known_@", ", ", _LOCATION)
_FINAL = expand_template("final_@", ", ", _LOCATION)
PIT_RESTATED_PURCHASES = f"""
SELECT p.*, known_edit_id, final_edit_id, {_KNOWN}, {_FINAL}
FROM {_PURCHASES} p
LEFT JOIN {_last_edit_sql("known", "received_at <= purchased_at")} USING (purchase_id)
LEFT JOIN {_last_edit_sql("final", "true")} USING (purchase_id)
WHERE [{_KNOWN}] IS DISTINCT FROM [{_FINAL}]
"""

# The star schema's fact table, excluding the surrogate key because its values are arbitrary.
PURCHASE_VERSION_NUMBERS = f"""
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY start_time, end_time, {ATTRIBUTES_ASC}
    ) AS number
    FROM (SELECT DISTINCT * EXCLUDE (is_current) FROM customer_history)
)
SELECT p.*, coalesce(max(number), 0) AS version_no
FROM {_PURCHASES} p LEFT JOIN versions h ON {_PIT_JOIN_CONDITION}
GROUP BY ALL
"""

STREAM_PIT_REVENUE = f"""
SELECT purchased_at::DATE AS purchase_date, country, count(*) AS purchase_count, {_REVENUE}
FROM ({PIT_JOIN_PURCHASES})
WHERE purchased_at IS NOT NULL
GROUP BY ALL
"""

_LATEST_COVERING_START = (
    f"SELECT max(start_time) FROM {{members}} h WHERE {_PIT_JOIN_CONDITION}"
)
# Surrogate key values are arbitrary, so they are excluded.
REKEYED_STARTS = f"""
WITH old AS (
    SELECT customer_id, start_time, max(end_time) AS end_time, bool_or(is_current) AS is_current
    FROM customer_history GROUP BY ALL
), new AS (
    SELECT customer_id, start_time, if(is_current AND customer_id IN (
        SELECT customer_id FROM customer_changes WHERE change_action = 'DELETE'
    ), {NOW}, end_time) AS end_time
    FROM old
    UNION ALL
    SELECT f.customer_id, update_timestamp, {OPEN_END_TIME} FROM customer_changes f
    ANTI JOIN old ON old.customer_id = f.customer_id AND start_time = update_timestamp
    WHERE change_action = 'INSERT'
), starts AS (
    SELECT purchase_id, coalesce(purchased_at < TIMESTAMP '2024-02-01', false) AS was_loaded,
        ({_LATEST_COVERING_START.format(members="old")}) AS before, ({_LATEST_COVERING_START.format(members="new")}) AS new_start
    FROM {_PURCHASES} p
)
SELECT purchase_id, if(was_loaded, before, NULL) AS old_start, new_start,
    if(was_loaded, if(before IS DISTINCT FROM new_start, 'rekeyed', 'kept'), 'added') AS status
FROM starts
"""
