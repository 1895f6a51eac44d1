"""Governed loss ratios and claims analytics for property-and-casualty books, on PySpark."""

__version__ = "0.1.0"
