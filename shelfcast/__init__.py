"""Inventory analytics on Spark: demand forecasting, reorder recommendations, ledger audits and model monitoring."""

__version__ = "0.1.0"
