"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match `condition`. Returns 0 rather than null if no row in the group matches."""
    return F.sum(F.when(condition, amount).otherwise(0))
