"""DuckDB SQL equivalents of the queries in ``queries.merges``."""

from dimtide.queries.sql_fragments import (
    DIFFERS_EMPTY,
    DIFFERS_PLAIN,
    DIFFERS_STRICT,
    LAST_EDITS,
    LAST_PER_LOAD,
    LAST_STAGED,
    NOW,
    RECORD_COLUMNS,
    expand_template,
    merge_loads_sql,
    load_states_cte,
)


def _merge_sql(
    target: str, source: str, update_condition: str, extra_columns: str = ""
) -> str:
    """Build SQL for the unchanged, updated and inserted rows after merging ``source`` into ``target``."""
    return f"""
    SELECT * FROM {target} t ANTI JOIN {source} s ON s.customer_id = t.customer_id AND {update_condition}
    UNION ALL BY NAME
    SELECT s.customer_id, {expand_template("s.@")}, {NOW} AS update_timestamp {extra_columns}
    FROM (SELECT *, row_number() OVER () AS row_id FROM {target}) t
    JOIN {source} s ON s.customer_id = t.customer_id AND {update_condition}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_seq DESC) = 1
    UNION ALL BY NAME
    SELECT {RECORD_COLUMNS}, {NOW} AS update_timestamp FROM {source} ANTI JOIN {target} USING (customer_id)
    """


SCD1_RUN = _merge_sql("customer_dim", "customer_raw", DIFFERS_EMPTY)
SCD1_MERGE_NULL_UNSAFE = _merge_sql("customer_dim", "customer_raw", DIFFERS_PLAIN)
SCD1_MERGE_NULL_SAFE = _merge_sql("customer_dim", LAST_STAGED, DIFFERS_STRICT)
SCD3_RUN = _merge_sql(
    "customer_scd3", "customer_raw", DIFFERS_PLAIN, ", t.email AS previous_email"
)
SCD4_CURRENT_RUN = _merge_sql("customer_dim", "customer_raw", "true")

STREAM_SCD1_LOADS = merge_loads_sql("customer_dim", LAST_PER_LOAD, DIFFERS_EMPTY)
STREAM_SCD3_LOADS = merge_loads_sql(
    "customer_scd3", LAST_PER_LOAD, DIFFERS_PLAIN, previous_email=True
)

MERGE_COUNTS_PER_LOAD = f"""
{load_states_cte("customer_dim", LAST_PER_LOAD, DIFFERS_EMPTY)}
SELECT load_time, count(t.step) AS rows_updated, count(*) - count(t.step) AS rows_inserted
FROM numbered s LEFT JOIN states t ON s.customer_id = t.customer_id AND s.step = t.step + 1
WHERE t.step IS NULL OR {DIFFERS_EMPTY}
GROUP BY load_time
"""

SCD3_PREVIOUS_STREET = f"""
WITH staged AS (
    SELECT customer_id, list(street ORDER BY load_time) AS streets,
        last(first_name ORDER BY load_time) AS first_name, last(city ORDER BY load_time) AS city
    FROM {LAST_PER_LOAD} GROUP BY customer_id
)
SELECT customer_id, first_name, street AS current_street, NULL AS old_street, city
FROM customer_dim ANTI JOIN staged USING (customer_id)
UNION ALL
SELECT customer_id, s.first_name, streets[-1],
    [held FOR held IN [t.street] || streets IF held IS DISTINCT FROM streets[-1]][-1], s.city
FROM staged s LEFT JOIN customer_dim t USING (customer_id)
"""

MERGE_EDITS_ORDERED_CLAUSES = f"""
SELECT * FROM customer_dim t
ANTI JOIN {LAST_EDITS} s
    ON s.customer_id = t.customer_id AND s.update_timestamp >= t.update_timestamp
UNION ALL
SELECT customer_id, {expand_template("s.@")}, s.update_timestamp
FROM {LAST_EDITS} s LEFT JOIN customer_dim t USING (customer_id)
WHERE dml_type <> 'D' AND coalesce(s.update_timestamp >= t.update_timestamp, true)
"""


def _merge_counts_sql(
    label: str, target: str, update_condition: str, *, by_history: bool = False
) -> str:
    """Build SQL for the merge row counts of ``target``, or of its downstream history if ``by_history``."""
    insert_count = (
        f"(SELECT count(*) FROM {LAST_STAGED} ANTI JOIN {target} USING (customer_id))"
    )
    updated_ids = f"""(
        SELECT customer_id FROM {target} t JOIN {LAST_STAGED} s USING (customer_id) WHERE {update_condition}
    )"""
    if not by_history:
        return f"SELECT '{label}', count(*), {insert_count}, (SELECT count(*) FROM {updated_ids}) FROM {target}"
    return f"""
    SELECT '{label}', count(*), {insert_count} + (SELECT count(DISTINCT customer_id) FROM {updated_ids}),
        count(*) FILTER (is_current AND customer_id IN {updated_ids})
    FROM customer_history
    """


ALL_TYPES_RUN = f"""
SELECT *, rows_before + rows_inserted AS rows_after
FROM (
    {_merge_counts_sql("scd1", "customer_dim", DIFFERS_EMPTY)}
    UNION ALL {_merge_counts_sql("scd2_history", "customer_dim", DIFFERS_EMPTY, by_history=True)}
    UNION ALL {_merge_counts_sql("scd3", "customer_scd3", DIFFERS_PLAIN)}
    UNION ALL {_merge_counts_sql("scd4_current", "customer_dim", "true")}
    UNION ALL {_merge_counts_sql("scd4_history", "customer_dim", "true", by_history=True)}
) targets (target_name, rows_before, rows_inserted, rows_updated)
"""
