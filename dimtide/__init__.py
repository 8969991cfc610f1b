"""Slowly changing dimensions (types 1 to 4) on Apache Spark."""

from dimtide.model import CUSTOMER, OPEN_END, Dimension

__all__ = ["CUSTOMER", "OPEN_END", "Dimension"]
