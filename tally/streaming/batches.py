"""Per-batch outputs for ``foreachBatch`` and ways to run a query.

``BatchTable`` writes each micro-batch's rows to ``<folder>/batch_id=<id>`` with overwrite, so
a batch replayed after a failure replaces its own earlier output: the table is exactly-once
even though ``foreachBatch`` is at-least-once. Several outputs of one batch run in the order
given, on one persisted copy of the batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tally.session import file_names, path_exists

BatchAction = Callable[[DataFrame, int], None]


class BatchTable:
    """A parquet table with one partition per micro-batch id.

    The partition column is ``batch_id`` unless ``column`` names another one (for tables whose
    rows carry their own logical batch id). ``within`` names columns by which the rows of a batch
    are kept in folders of their own, so that reads with a filter on them leave out the others.
    """

    def __init__(self, folder: str, column: str = "batch_id", within: Sequence[str] = ()):
        self.folder = folder.rstrip("/")
        self.column = column
        self.within = list(within)

    def path(self, batch_id: int) -> str:
        """The folder of one batch."""
        return f"{self.folder}/{self.column}={int(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*self.within).parquet(self.path(batch_id))

    __call__ = write

    def remove(self, spark: SparkSession, batch_id: int) -> None:
        """Delete one batch's partition. Callers only remove partitions they wrote themselves."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(batch_id))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows written by one batch."""
        return spark.read.parquet(self.path(batch_id))

    def ids(self, spark: SparkSession) -> list[int]:
        """The ids of the batches written so far, told from their folders' names alone."""
        start = f"{self.column}="
        return sorted(int(name.removeprefix(start)) for name in file_names(spark, self.folder)
                      if name.startswith(start))

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch has rows, for tables whose batches are split ``within``."""
        return any("=" in name for name in file_names(spark, self.path(batch_id)))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches, with the partition column as a bigint column."""
        if not path_exists(spark, self.folder):
            if schema is None:
                raise FileNotFoundError(self.folder)
            return spark.createDataFrame([], f"{schema}, {self.column} bigint")
        df = spark.read.parquet(self.folder)
        return df.withColumn(self.column, F.col(self.column).cast("bigint"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The rows of the newest batch (for tables holding one snapshot per batch)."""
        return self.batch(spark, self.ids(spark)[-1])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of the newest batch older than ``batch_id``, or None if there is none."""
        older = [known for known in self.ids(spark) if known < batch_id]
        return self.batch(spark, older[-1]) if older else None


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps for as long as its checkpoint exists."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that a streaming query has finished, -1 if there is none."""
    names = file_names(spark, f"{checkpoint}/commits")
    return max((int(name) for name in names if name.isdigit()), default=-1)


class RecordArchive:
    """A parquet table that holds every record once, identified by ``keys``.

    Each batch has a partition of its own, named for the streaming query and the batch, so only a
    replay of that batch replaces it. Records that other batches have archived, such as those of an
    earlier query over the same topic, are left out. ``position`` is the key that rises within a
    batch; only archived records in its range are read for that.
    """

    def __init__(self, folder: str, keys: Sequence[str] = ("topic", "partition", "offset"),
                 position: str = "offset"):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.position = position

    def _part(self, stream: str, batch_id: int) -> str:
        return f"{self.folder}/stream={stream}/batch_id={int(batch_id)}"

    def merge(self, records: DataFrame, stream: str, batch_id: int) -> None:
        """Archive those of a batch's records that no other batch holds."""
        spark = records.sparkSession
        records = records.dropDuplicates(self.keys)
        if path_exists(spark, self.folder):
            first, last = records.agg(F.min(self.position), F.max(self.position)).first()
            own = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
            known = self.read(spark).where(~own & F.col(self.position).between(first, last))
            records = records.join(known.select(*self.keys), self.keys, "left_anti")
        records.write.mode("overwrite").parquet(self._part(stream, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.folder)


class PartialCounts(BatchTable):
    """Per-batch partial counts, merged on read, with optional compaction.

    Reading sums the partials of every batch. ``compact`` folds all batches written so far into
    ``<folder>_compacted/upto=<id>``; later reads take the newest such version plus only the
    batches after it, so a long-running stream does not rescan its whole history. Compaction
    writes a new version and leaves the batches in place, so it is safe to repeat. A batch that
    is still being written must not be folded in: see :func:`last_committed`.
    """

    def __init__(self, folder: str, keys: Sequence[str], count: str = "count"):
        super().__init__(folder)
        self.keys = list(keys)
        self.count = count
        self.compacted = f"{self.folder}_compacted"

    def _latest_compaction(self, spark: SparkSession) -> tuple[int | None, DataFrame | None]:
        if not path_exists(spark, self.compacted):
            return None, None
        versions = spark.read.parquet(self.compacted)
        upto = versions.agg(F.max("upto")).first()[0]
        return upto, versions.where(F.col("upto") == upto).drop("upto")

    def parts(self, spark: SparkSession, newest: int | None = None) -> DataFrame:
        """The newest compaction and the partials of later batches, up to batch ``newest``."""
        upto, base = self._latest_compaction(spark)
        partials = self.read(spark)
        if upto is not None:
            partials = partials.where(F.col("batch_id") > upto)
        if newest is not None:
            partials = partials.where(F.col("batch_id") <= newest)
        parts = partials.select(*self.keys, self.count)
        if base is not None:
            parts = parts.unionByName(base.select(*self.keys, self.count))
        return parts

    def merged(self, spark: SparkSession) -> DataFrame:
        """Final counts: the newest compaction plus the partials of later batches."""
        return merged_counts(self.parts(spark), self.keys, self.count)

    def compact(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Fold every batch that the query with this checkpoint has finished into a new compacted
        version; returns its batch id, None if there is none."""
        done = last_committed(spark, checkpoint)
        newest = self.read(spark).where(F.col("batch_id") <= done).agg(F.max("batch_id")).first()[0]
        upto, _ = self._latest_compaction(spark)
        if newest is None or (upto is not None and upto >= newest):
            return upto
        merged_counts(self.parts(spark, newest), self.keys, self.count).write.mode(
            "overwrite").parquet(f"{self.compacted}/upto={int(newest)}")
        return int(newest)


# Files one micro-batch may take are numbered with a broadcast of at most this many rows.
BROADCAST_FILES_LIMIT = 100_000


def per_file(action: BatchAction, ledger: BatchTable, order: Sequence[str],
             file_col: str = "file_name") -> BatchAction:
    """Treat every file as one logical batch, numbered 0, 1, 2... in ``order``.

    A micro-batch may take several files. Its files get consecutive ids after those of earlier
    micro-batches, in ``order`` (for example the file's first timestamp, then its name), and
    each row gets its file's id as ``batch_id`` before ``action`` runs. The number of files so far
    is kept in ``ledger`` after the action, so a replayed micro-batch gets the same ids and only
    the last entry is read. The file source hands files over oldest first, so ids follow arrival
    order.
    """

    def run(df: DataFrame, micro_batch: int) -> None:
        spark = df.sparkSession
        last = ledger.before(spark, micro_batch)
        seen = last.first()["files"] if last is not None else 0
        firsts = df.groupBy(file_col).agg(*[F.min(c).alias(f"_o{i}") for i, c in enumerate(order)])
        ranked = firsts.select(
            file_col,
            (F.row_number().over(Window.orderBy(*[f"_o{i}" for i in range(len(order))], file_col))
             - 1 + F.lit(seen)).cast("bigint").alias("batch_id"),
        ).persist()
        files = ranked.count()
        ids = F.broadcast(ranked) if files <= BROADCAST_FILES_LIMIT else ranked
        try:
            action(df.join(ids, file_col), micro_batch)
            ledger.write(spark.createDataFrame([(seen + files,)], "files bigint"), micro_batch)
        finally:
            ranked.unpersist()

    return run


def in_order(*actions: BatchAction) -> BatchAction:
    """One ``foreachBatch`` function running ``actions`` in order on one persisted batch."""

    def run(df: DataFrame, batch_id: int) -> None:
        if len(actions) == 1:
            actions[0](df, batch_id)
            return
        df.persist()
        try:
            for action in actions:
                action(df, batch_id)
        finally:
            df.unpersist()

    return run


def transformed(fn: Callable[[DataFrame], DataFrame], action: BatchAction) -> BatchAction:
    """Apply a caller's batch function to each micro-batch, then ``action`` to its result."""
    return lambda df, batch_id: action(fn(df), batch_id)


def preview(n: int, table: BatchTable | None = None, group: str | None = None) -> BatchAction:
    """Show up to ``n`` rows of each batch.

    With a ``table``, the first ``n`` rows of every ``group`` within the batch, when it holds several
    logical batches, are written there by the executors. ``n`` rows of each micro-batch are printed.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        shown = df
        if table is not None:
            if group is None:
                shown = df.limit(n)
            else:
                w = Window.partitionBy(group).orderBy(F.monotonically_increasing_id())
                shown = df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")
            table.write(shown, batch_id)
            shown = table.batch(df.sparkSession, batch_id)
        print(f"-------- batch {batch_id} --------")
        for row in shown.take(n):
            print(row)

    return run


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow, then
    stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_continuous(writer: DataStreamWriter, interval: str = "0 seconds") -> StreamingQuery:
    """Start a query that keeps polling its source for new data."""
    return writer.trigger(processingTime=interval).start()


def batch_writer(stream: DataFrame, action: BatchAction, checkpoint: str,
                 output_mode: str = "append", name: str | None = None) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(action).outputMode(output_mode) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer


def merged_counts(partials: DataFrame, keys: Sequence[str], count: str = "count") -> DataFrame:
    """Final counts from per-batch partial counts: one row per key, partials summed."""
    return partials.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))
