"""Aislewise: product recommendations for an online shop, from raw tracking logs, on Spark."""

__version__ = "0.1.0"
