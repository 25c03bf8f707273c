"""Union the results of several named tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all `tables`, prepending a `label_col` column with each row's source table name."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def count_rows_per_table(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per table, with its name in `label_col` and its `row_count`."""
    row_count = count("*").alias("row_count")
    return union_with_label(
        {name: df.agg(row_count) for name, df in tables.items()}, label_col
    )
