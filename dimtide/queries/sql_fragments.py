"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Sequence

from dimtide.model import CUSTOMER


def expand_template(
    template: str, separator: str = ", ", names: Sequence[str] = CUSTOMER.attributes
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


ATTRIBUTES = expand_template("@")
RECORD_COLUMNS = f"customer_id, {ATTRIBUTES}"
ATTRIBUTES_ASC = expand_template("@ NULLS FIRST")
ATTRIBUTES_DESC = expand_template("@ DESC NULLS LAST")

NOW = "TIMESTAMP '2024-03-01'"
OPEN_END_TIME = "TIMESTAMP '9999-12-31'"

# Change detection predicates for target row t and source row s, one per null comparison mode.
DIFFERS_PLAIN = "coalesce(" + expand_template("t.@ <> s.@", " OR ") + ", false)"
DIFFERS_EMPTY = (
    "(" + expand_template("coalesce(t.@, '') <> coalesce(s.@, '')", " OR ") + ")"
)
DIFFERS_STRICT = "(" + expand_template("t.@ IS DISTINCT FROM s.@", " OR ") + ")"


def first_row_per_group(table: str, partition_by: str, order_by: str) -> str:
    """Build a subquery that selects the first row per group, ignoring null customer IDs."""
    return f"""(SELECT * FROM {table} WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"""


LAST_STAGED = first_row_per_group("customer_raw", "customer_id", "row_seq DESC")
LAST_PER_LOAD = first_row_per_group(
    "customer_raw", "customer_id, load_time", "row_seq DESC"
)
LAST_EDITS = first_row_per_group(
    "customer_edits", "customer_id", "update_timestamp DESC, edit_id DESC"
)

# Tie-breaking order for overlapping versions.
VERSION_PRECEDENCE = f"start_time DESC, end_time DESC, {ATTRIBUTES_DESC}"


def end_time_as_string(query: str) -> str:
    """Wrap ``query`` to format its ``end_time`` column as a string."""
    formatted_end_time = "strftime(end_time, '%Y-%m-%d %H:%M:%S.%f')"
    return f"SELECT * REPLACE ({formatted_end_time} AS end_time) FROM ({query})"


def load_states_cte(
    table: str, loads: str, change_predicate: str, *, previous_email: bool = False
) -> str:
    """Build a WITH clause with each ID's ``numbered`` loads and its row ``states`` after each load."""
    columns = [
        f"if({change_predicate}, s.{name}, t.{name})" for name in CUSTOMER.attributes
    ]
    if previous_email:
        columns.insert(3, f"if({change_predicate}, t.email, t.previous_email)")
    return f"""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_time) AS step
        FROM {loads}
    ), initial AS (
        SELECT *, 0::BIGINT AS step FROM {table}
        UNION ALL BY NAME
        SELECT {RECORD_COLUMNS}, load_time AS update_timestamp, step
        FROM numbered ANTI JOIN {table} USING (customer_id) WHERE step = 1
    ), states AS (
        SELECT * FROM initial
        UNION ALL
        SELECT t.customer_id, {", ".join(columns)},
            if({change_predicate}, s.load_time, t.update_timestamp), s.step
        FROM states t JOIN numbered s ON s.customer_id = t.customer_id AND s.step = t.step + 1
    )
    """


def merge_loads_sql(
    table: str, loads: str, change_predicate: str, *, previous_email: bool = False
) -> str:
    """Build a query that returns ``table`` after merging each ID's ``loads`` in time order."""
    return f"""
    {load_states_cte(table, loads, change_predicate, previous_email=previous_email)}
    SELECT t.* EXCLUDE (step)
    FROM states t ANTI JOIN numbered s ON s.customer_id = t.customer_id AND s.step = t.step + 1
    """
