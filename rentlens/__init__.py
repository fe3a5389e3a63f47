"""Rent valuation on Spark: listing cleaning, model evaluation and batch scoring."""

__version__ = "0.1.0"
