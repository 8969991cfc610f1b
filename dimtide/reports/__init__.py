"""Read-only reports on files, staging data, change feeds, history tables, facts and task runs."""
