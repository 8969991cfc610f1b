"""DDL, DML and inspection queries that run directly against warehouse tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import DIMENSION_TABLE, HISTORY_TABLE, STAGING_TABLE, TYPE3_TABLE
from dimtide.functions.times import timestamp
from dimtide.jobs.tables import create_tables, run_statements, truncate
from dimtide.model import CUSTOMER
from dimtide.operators.dml import Delete, Insert, Update
from dimtide.queries.inputs import (
    FEED,
    RUN_TIME,
    rename_key_counts,
    read_table,
    with_end_time_as_string,
    create_working_copy,
)
from dimtide.reports.tables import (
    find_duplicate_keys,
    count_rows_per_table,
    count_rows_per_key,
    union_tables,
    trace_keys,
)


def _insert_values(spark: SparkSession, **values: Column | int | str) -> Insert:
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return Insert(spark.range(1, numPartitions=1).select(*columns))


def _rename_country(old_name: str, new_name: str) -> Update:
    assignments = {"country": F.lit(new_name), "update_timestamp": timestamp(RUN_TIME)}
    return Update(F.col("country") == old_name, assignments)


def create_and_reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the four working tables, then truncate all but the SCD Type 3 table."""
    schemas = {
        DIMENSION_TABLE: CUSTOMER.table_schema,
        STAGING_TABLE: CUSTOMER.record_schema,
        HISTORY_TABLE: CUSTOMER.history_schema,
        TYPE3_TABLE: customer.TYPE3_POLICY.table_schema,
    }
    warehouse = create_working_copy(spark, data_dir)
    create_tables(warehouse, schemas)
    for name, schema in schemas.items():
        source_df = read_table(spark, data_dir, name).select(*schema.names)
        run_statements(warehouse, name, [Insert(source_df)], RUN_TIME)
    populated_snapshot = warehouse.snapshot()
    truncate(warehouse, [DIMENSION_TABLE, STAGING_TABLE, HISTORY_TABLE])

    def summarize_table(name: str) -> DataFrame:
        before_df = populated_snapshot.read(name)
        after_df = warehouse.read(name)
        is_retained = F.col("kept")
        combined_df = before_df.select(F.lit(False).alias("kept")).union(
            after_df.select(F.lit(True))
        )
        return combined_df.agg(
            F.lit(",".join(after_df.columns)).alias("column_names"),
            F.count_if(~is_retained).alias("rows_before"),
            F.count_if(is_retained).alias("rows_after"),
        )

    return union_tables({name: summarize_table(name) for name in schemas}, "table_name")


def dml_insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged records with default timestamps, plus one literal row, without key checks."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    statements = [
        Insert(read_table(spark, data_dir, STAGING_TABLE).select(*CUSTOMER.columns)),
        _insert_values(
            spark,
            customer_id=223136,
            first_name="Tavrel",
            last_name="Ondaquil",
            update_timestamp=timestamp(datetime(2024, 2, 29, 12)),
        ),
    ]
    run_statements(warehouse, DIMENSION_TABLE, statements, RUN_TIME)
    return warehouse.read(DIMENSION_TABLE)


def dml_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename a country, then set empty states to null. Only the rename updates the timestamp."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    statements = [
        _rename_country("Velmora", "New Velmora"),
        Update(F.col("state") == "", {"state": F.lit(None)}),
    ]
    run_statements(warehouse, DIMENSION_TABLE, statements, RUN_TIME)
    return warehouse.read(DIMENSION_TABLE)


def dml_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one customer, then one country's customers whose email is undeliverable."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    statements = [
        Delete(F.col(CUSTOMER.key) == 73),
        Delete((F.col("country") == "Tarquel") & F.col("email").endswith(".invalid")),
    ]
    run_statements(warehouse, DIMENSION_TABLE, statements, RUN_TIME)
    return warehouse.read(DIMENSION_TABLE)


def dml_to_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a direct update, delete and insert to the SCD Type 2 history via the change feed."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, HISTORY_TABLE)
    flow = customer.FLOWS["scd2-record"]
    flow.install(warehouse)
    statements = [
        _rename_country("Velmora", "New Velmora"),
        Delete(F.col("country") == "Tarquel"),
        _insert_values(spark, customer_id=223136, first_name="Tavrel"),
    ]
    run_statements(warehouse, DIMENSION_TABLE, statements, RUN_TIME)
    flow.run(warehouse, RUN_TIME)
    return with_end_time_as_string(warehouse.read(HISTORY_TABLE))


def sql_views_follow_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table, feed and change set views initially, after merging and after versioning.

    The views are registered once and reflect every write. The ``sql`` command exposes the same views.
    """
    table_names = STAGING_TABLE, DIMENSION_TABLE, TYPE3_TABLE, HISTORY_TABLE
    warehouse = create_working_copy(spark, data_dir, *table_names)
    flow = customer.FLOWS["scd2-cycle"]
    flow.install(warehouse)
    customer.register_views(warehouse, lambda: RUN_TIME)

    def summarize_view(name: str) -> DataFrame:
        df = spark.table(name)
        current_count = (
            F.count_if("is_current") if "is_current" in df.columns else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(CUSTOMER.key).alias("customers"),
            current_count.cast("long").alias("current_rows"),
        )

    def summarize_all_views() -> DataFrame:
        view_names = *table_names, customer.FEED_VIEW, *customer.CHANGE_SET_VIEWS
        return union_tables(
            {name: summarize_view(name) for name in view_names}, "object_name"
        )

    stage_summaries = [summarize_all_views()]
    for task in flow.tasks:
        task.run(warehouse, RUN_TIME)
        stage_summaries.append(summarize_all_views())
    return union_tables(dict(enumerate(stage_summaries, start=1)), "stage_no")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and customers in staging, dimensions, feed and history for pre/post-run checks."""
    table_names = (STAGING_TABLE, DIMENSION_TABLE, TYPE3_TABLE, FEED, HISTORY_TABLE)
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return rename_key_counts(count_rows_per_table(tables, CUSTOMER.key))


def unique_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that occur exactly once in the dimension, which has no primary key constraint."""
    counts = count_rows_per_key(
        read_table(spark, data_dir, DIMENSION_TABLE), CUSTOMER.key
    )
    return counts.where(F.col("row_count") == 1)


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the dimension, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(read_table(spark, data_dir, DIMENSION_TABLE), CUSTOMER)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace four customers through the dimension, the pending change feed and the history."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (DIMENSION_TABLE, HISTORY_TABLE, FEED)
    }
    matched_df = trace_keys(tables, CUSTOMER.key, [0, 72, 73, 223136])
    return with_end_time_as_string(matched_df.drop("change_row_id"))
