"""Tillhouse: a retail warehouse and campaign-lift analytics library on PySpark."""

__version__ = "0.1.0"
