"""Run a Python function over the Arrow batches of a DataFrame's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tally.session import ship_package


def map_columns(
    rows: DataFrame,
    work: Callable[..., dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``rows``: it gets one list per column, in order,
    and returns a dict with one list or array per column of ``schema``.

    Batches stream through, so a task holds one batch at a time, whatever its partition's size.
    """
    ship_package(rows.sparkSession)
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema
            )

    return rows.mapInArrow(run, fields)
