"""A persistent table catalog: save tables into a namespace and list what it holds.

Works with Spark's built-in catalog and with a Hive metastore alike; tables are written in the
session's default data source format.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{where}")


def save_tables(spark: SparkSession, namespace: str, tables: Mapping[str, DataFrame],
                location: str | None = None) -> None:
    """Create ``namespace`` if missing and save each DataFrame as a persistent table in it."""
    create_namespace(spark, namespace, location)
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{_quote(namespace)}.{_quote(name)}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """``namespace, tableName, isTemporary`` for the tables of ``namespace`` (and the session's
    temporary views, which belong to no namespace)."""
    return spark.sql(f"SHOW TABLES IN {_quote(namespace)}")
