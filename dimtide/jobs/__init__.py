"""Batch jobs on a warehouse: each reads stored tables, applies an operator and commits once."""
