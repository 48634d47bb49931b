"""A user-defined, mergeable mean that SQL can call.

A pandas aggregate UDF on its own has no partial phase: every row of a group is shipped to
one task. Here the user's aggregate is split the way Spark splits its built-ins:

1. ``update``: each partition folds its rows into one ``(sum, count)`` buffer per group, on
   Arrow batches with Arrow's grouped aggregation (``mapInArrow``), so only buffers leave the
   task;
2. ``merge`` and ``evaluate``: a grouped aggregate UDF, registered under its own SQL name,
   adds the buffers of a group and divides; a group without values gives NaN (the UDF returns
   null, which the calling SQL maps to NaN, as Arrow cannot carry a NaN out of pandas).

Sums are exact integers, so the result does not depend on partitioning or merge order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tally.operators.mergeable import check_name
from tally.session import ship_package

BUFFER_COLUMNS = ("buf_sum", "buf_count")


def _merge_evaluate(buf_sum: pd.Series, buf_count: pd.Series) -> float | None:
    total = sum(int(x) for x in buf_sum.dropna())
    n = int(buf_count.fillna(0).sum())
    # Arrow carries a NaN returned from pandas as null, so "no values" is returned as null
    # and turned into NaN by the SQL that calls the aggregate.
    return None if n == 0 else total / n


def register_mean(spark: SparkSession, name: str) -> str:
    """Register the merge-and-evaluate step as ``name(buf_sum, buf_count)`` for SQL.

    ``name`` must not be a built-in function name: this aggregate never replaces ``avg``.
    """
    ship_package(spark)
    check_name(spark, name)
    spark.udf.register(name, F.pandas_udf(_merge_evaluate, DoubleType()))
    return name


def _update(batches: Iterator[pa.RecordBatch], keys: list[str], value: str) -> pa.Table | None:
    """Fold Arrow batches into one ``(keys, sum, count)`` buffer per group, exactly."""
    exact = pa.decimal128(38, 0)
    partials = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table.set_column(table.schema.get_field_index(value), value,
                                 pc.cast(table[value], exact))
        partials.append(table.group_by(keys).aggregate([(value, "sum"), (value, "count")]))
    if not partials:
        return None
    merged = pa.concat_tables(partials).group_by(keys).aggregate(
        [(f"{value}_sum", "sum"), (f"{value}_count", "sum")])
    return pa.table(
        [*(merged[k] for k in keys),
         pc.cast(merged[f"{value}_sum_sum"], exact),
         pc.cast(merged[f"{value}_count_sum"], pa.int64())],
        names=[*keys, *BUFFER_COLUMNS],
    )


def partial_buffers(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per-partition ``(keys, buf_sum, buf_count)`` buffers of the non-null ``value`` integers.

    The update runs on Arrow batches with Arrow's grouped aggregation, so no row is converted
    to Python objects. Groups whose values are all null still get a buffer (with count 0), so
    they reach the result as NaN. ``buf_sum`` is decimal(38, 0) and cannot overflow.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    if not keys:
        # A global aggregate: every partition reports a buffer, empty ones included, so the
        # merge always sees at least one row and an empty input evaluates to NaN.
        staged = df.select(F.lit(0).alias("_all"), value)
        return partial_buffers(staged, ["_all"], value).drop("_all")
    out_schema = ", ".join(
        [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
        + ["buf_sum decimal(38,0)", "buf_count bigint"]
    )
    global_key = keys == ["_all"]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _update(batches, keys, value)
        if table is None and global_key:
            table = pa.table({"_all": pa.array([0], pa.int32()),
                              "buf_sum": pa.array([0], pa.decimal128(38, 0)),
                              "buf_count": pa.array([0], pa.int64())})
        if table is not None:
            yield from table.to_batches()

    return df.select(*keys, value).mapInArrow(update, out_schema)


def mean_by_sql(spark: SparkSession, df: DataFrame, keys: Sequence[str], value: str,
                function: str, result: str, view: str) -> DataFrame:
    """Run the registered mean ``function`` from SQL over ``df``'s partial buffers."""
    partial_buffers(df, keys, value).createOrReplaceTempView(view)
    key_list = ", ".join(f"`{k}`" for k in keys)
    select_keys = f"{key_list}, " if keys else ""
    group_by = f" GROUP BY {key_list}" if keys else ""
    out = spark.sql(
        f"SELECT {select_keys}coalesce({function}(buf_sum, buf_count), double('NaN')) AS `{result}` "
        f"FROM `{view}`{group_by}"
    )
    # The query is analyzed, so the internal view of buffers is no longer needed.
    spark.catalog.dropTempView(view)
    return out
