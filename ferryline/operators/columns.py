"""Helpers for adding columns to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, predicate pushdown would inline the expression into each downstream filter on it.
    """
    return df.withColumn(col_name, explode(array(expr)))
