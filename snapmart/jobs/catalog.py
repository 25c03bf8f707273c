"""Expose the warehouse to SQL through session temp views or shared metastore tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from snapmart.jobs.digest import read_history_with_digests
from snapmart.jobs.transform import MARTS, register_temp_views, staging_models
from snapmart.sources.warehouse import DATE_COLUMN, RAW_SCHEMAS, Warehouse


def run_sql(
    warehouse: Warehouse, statement: str, as_of: date, /, **values: object
) -> DataFrame:
    """Run Spark SQL over the history tables, the staging views and the current marts.

    `values` are bound to the statement's `:name` parameter markers, which prevents SQL injection.
    """
    register_temp_views(warehouse.history())
    register_temp_views(staging_models(read_history_with_digests(warehouse), as_of))
    marts = warehouse.released(MARTS)
    if marts.exists():
        register_temp_views(marts.current().tables())
    return warehouse.spark.sql(statement, args=values)


def register(warehouse: Warehouse, database: str) -> None:
    """Register the history and current marts as external tables in the session's metastore.

    Call this after each load or build. Dropping the external tables does not delete their data.
    """
    spark = warehouse.spark
    marts = warehouse.released(MARTS)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
        args={"database": database},
    )

    for name in RAW_SCHEMAS:
        raw_table = warehouse.raw(name)
        params = {"table": f"{database}.{name}", "path": raw_table.path}
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({raw_table.schema().toDDL()}) "
            f"USING parquet PARTITIONED BY ({DATE_COLUMN}) LOCATION :path",
            args=params,
        )
        spark.catalog.recoverPartitions(params["table"])

    if not marts.exists():
        return
    release = marts.current()
    for name, schema in release.schemas.items():
        params = {"table": f"{database}.{name}", "path": release.path(name)}
        if spark.catalog.tableExists(params["table"]):
            spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", args=params)
        else:
            spark.catalog.createTable(
                params["table"], params["path"], "parquet", schema
            )
