"""Cupel: a bronze, silver and gold sales warehouse built from PySpark DataFrame operators."""

__version__ = "0.1.0"
