"""Rank the traders of a vehicle marketplace and recommend which to invite to each auction, using Apache Spark."""

__version__ = "0.1.0"
