"""Apply a caller's function to ticks of event time, each a batch of its own.

A micro-batch may hold the rows of many ticks, and late rows of a tick may come in a later one. The
rows are therefore stored with their tick, and after every micro-batch the function is applied again
to all rows of the ticks that it touched. The function always sees one whole tick and nothing else.

The caller gives one function and says how it runs: :func:`as_queries` takes a function of Spark
DataFrames and runs a query per tick, which Spark splits over many tasks, so ticks may be of any
size. :func:`as_tasks` takes a function of pandas DataFrames and runs it within tasks, which suits
very many ticks that each fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from tally.session import path_exists, ship_package
from tally.streaming.batches import BatchTable, batch_writer, run_available

TICK = "batch_start"
#: The column by which stored rows are kept apart, so that only the hours touched are read again.
HOUR = "tick_hour"

#: Applies a function to each tick of some rows and writes the results, with the given schema, to a
#: new folder.
TickFunction = Callable[[DataFrame, StructType, str], None]


def as_tasks(function: Callable[[pd.DataFrame], pd.DataFrame]) -> TickFunction:
    """Run ``function`` within tasks, on one tick after the other, each held in memory."""

    def one_tick(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return function(rows).assign(**{TICK: key[0]})

    def apply(rows: DataFrame, schema: StructType, folder: str) -> None:
        ship_package(rows.sparkSession)
        made = rows.groupBy(TICK).applyInPandas(one_tick, schema)
        made.write.mode("overwrite").parquet(f"{folder}/tick=all")

    return apply


def as_queries(function: Callable[[DataFrame], DataFrame], at_once: int = 8) -> TickFunction:
    """Run a query with ``function`` for each tick, ``at_once`` of them at a time."""

    def apply(rows: DataFrame, schema: StructType, folder: str) -> None:
        micros = F.unix_micros(TICK)
        ticks = [row[0] for row in rows.select(micros).distinct().collect()]

        def one_tick(tick: int) -> None:
            made = function(rows.where(micros == tick)).withColumn(TICK, F.timestamp_micros(F.lit(tick)))
            made.select(*(F.col(f"`{f.name}`").cast(f.dataType) for f in schema)).write.mode(
                "overwrite").parquet(f"{folder}/tick={tick}")

        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(one_tick, ticks))

    return apply


class TickResults:
    """The rows that one streaming query has read and its function's results, by micro-batch."""

    def __init__(self, folder: str, schema: str):
        self.rows = BatchTable(f"{folder.rstrip('/')}/rows", within=[HOUR])
        self.results = BatchTable(f"{folder.rstrip('/')}/results")
        self.schema = StructType([*StructType().add(TICK, TimestampType()), *StructType.fromDDL(schema)])

    def read(self, spark: SparkSession) -> DataFrame:
        """``batch_start`` and the function's columns, from the last time each tick was touched."""
        if not path_exists(spark, self.results.folder):
            return spark.createDataFrame([], self.schema)
        last = self.rows.read(spark).groupBy(TICK).agg(F.max("batch_id").alias("batch_id"))
        made = spark.read.schema(
            StructType([*self.schema, *StructType.fromDDL("batch_id bigint, tick string")])
        ).parquet(self.results.folder)
        return made.join(last, [TICK, "batch_id"]).select(*self.schema.names)


def per_tick(stream: DataFrame, time_col: str, seconds: int, function: TickFunction,
             table: TickResults, checkpoint: str) -> StreamingQuery:
    """Apply ``function`` to the rows of every tick of ``seconds``, up to the last row available."""

    def update(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        tick = F.window(time_col, f"{int(seconds)} seconds").start
        timed = df.withColumn(TICK, tick).withColumn(HOUR, F.expr(f"unix_seconds({TICK}) div 3600"))
        # in order of time, so that an hour's rows lie in one file or a few, not in one of every task
        table.rows.write(timed.repartitionByRange(HOUR, TICK), batch_id)
        if not table.rows.holds(spark, batch_id):
            return
        touched = table.rows.batch(spark, batch_id).select(TICK, HOUR).distinct()
        hours = [row[0] for row in touched.select(HOUR).distinct().collect()]
        stored = table.rows.read(spark).where(F.col(HOUR).isin(hours) & (F.col("batch_id") <= batch_id))
        whole = stored.join(touched.select(TICK), TICK, "left_semi").drop("batch_id", HOUR)
        function(whole, table.schema, table.results.path(batch_id))

    return run_available(batch_writer(stream, update, checkpoint))
