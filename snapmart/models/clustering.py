"""K-means and feature vector helpers shared by the stack and theme models."""

from __future__ import annotations

from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending `indices` and their `values` without a Python UDF.

    Spark has no built-in function for this, but it can parse the `VectorUDT` struct from JSON.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *[value.alias(name) for name, value in fields.items()]
    ).alias("vector")
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct)), schema)["vector"]


def k_means(points: DataFrame, prediction_col: str, **kwargs: Any) -> DataFrame:
    """Cluster `points` by `features` and add the cluster ID as `prediction_col`.

    `kwargs` are passed to `KMeans`.
    """
    # Spark may auto-select the block solver, which fails with fewer than k distinct points.
    return (
        KMeans(predictionCol=prediction_col, solver="row", **kwargs)
        .fit(points)
        .transform(points)
    )
