"""Access to a folder of parquet tables, one ``<name>.parquet`` per table.

Reads are lazy; filters and column selections of the jobs reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def range_rows(spark: SparkSession, first: int, last: int, partitions: int | None = None,
               name: str = "value") -> DataFrame:
    """Integers ``first..last`` (inclusive) as one column, split into ``partitions`` slices.

    Generated on the executors (no driver-side list), so any length works.
    """
    return spark.range(first, last + 1, 1, partitions).withColumnRenamed("id", name)
