"""Aggregates that the caller defines and SQL can call.

An aggregate is four functions: ``initialize`` makes an empty buffer, ``update`` folds values into
it, ``merge`` joins two buffers and ``evaluate`` turns the last one into the result. They run in two
steps, as Spark's own aggregates do. Each task folds its rows into one buffer per group, so only
buffers are shuffled; a SQL function then merges the buffers of a group and evaluates them.

The result doesn't depend on partitioning as long as ``merge`` is associative and commutative.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tally.session import ship_package

BUFFER = "buffer"
#: Groups that a task keeps open; beyond it hands its buffers on and begins new ones.
OPEN_GROUPS = 50_000


@dataclass(frozen=True)
class MergeableAggregate:
    """The caller's functions; ``update`` gets the non-null values of a group in one batch."""

    initialize: Callable[[], Any]
    update: Callable[[Any, list], Any]
    merge: Callable[[Any, Any], Any]


def check_name(spark: SparkSession, name: str) -> None:
    """Refuse the name of a built-in function, which a registered one would hide."""
    if spark.sql("SHOW SYSTEM FUNCTIONS").filter(F.lower("function") == name.lower()).count():
        raise ValueError(f"{name} is a built-in function; choose another name")


def register_evaluation(spark: SparkSession, name: str, aggregate: MergeableAggregate,
                        evaluate: Callable[[Any], Any], returns: str) -> None:
    """Register ``name(buffer)`` for SQL: it merges a group's buffers and evaluates the result."""
    check_name(spark, name)
    ship_package(spark)

    def merged(buffers: pd.Series) -> object:
        total = aggregate.initialize()
        for buffer in buffers:
            total = aggregate.merge(total, pickle.loads(buffer))
        return evaluate(total)

    spark.udf.register(name, F.pandas_udf(merged, returns))


def partial_buffers(rows: DataFrame, keys: Sequence[str], value: str,
                    aggregate: MergeableAggregate) -> DataFrame:
    """``keys`` and ``buffer``: the folded values of each group, once or more per task.

    A group whose values are all null has an empty buffer.
    """
    ship_package(rows.sparkSession)
    keys = list(keys)
    chosen = rows.select(*keys, value)
    schema = StructType([chosen.schema[k] for k in keys]).add(BUFFER, BinaryType())
    arrow_schema = to_arrow_schema(schema)

    def table(open_groups: dict[tuple, Any]) -> pa.RecordBatch:
        lines = [(*group, pickle.dumps(buffer)) for group, buffer in open_groups.items()]
        columns = zip(*lines, strict=True) if lines else [()] * len(arrow_schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)],
            schema=arrow_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_groups: dict[tuple, Any] = {}
        for batch in batches:
            values: dict[tuple, list] = {}
            *groups, column = (c.to_pylist() for c in batch.columns)
            for *group, one in zip(*groups, column, strict=True):
                own = values.setdefault(tuple(group), [])
                if one is not None:
                    own.append(one)
            for group, own in values.items():
                buffer = open_groups[group] if group in open_groups else aggregate.initialize()
                open_groups[group] = aggregate.update(buffer, own)
            if len(open_groups) > OPEN_GROUPS:
                yield table(open_groups)
                open_groups = {}
        yield table(open_groups)

    return chosen.mapInArrow(fold, schema)
