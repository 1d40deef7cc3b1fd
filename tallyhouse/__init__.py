"""Marketplace settlement and reconciliation on PySpark."""

__version__ = "0.1.0"
