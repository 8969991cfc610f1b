"""Predefined jobs and reports on the customer tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds one
``<table>.parquet`` file or directory per table and is never modified: jobs that write use their own
warehouse. Each module has a ``<module>_sql`` counterpart with equivalent queries in plain SQL.
"""
