"""Apartment-listing analytics on Spark: clean, enrich, explore, price, segment and recommend."""

__version__ = "0.1.0"
