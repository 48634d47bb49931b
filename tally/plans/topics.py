"""Broker records and consumer-group positions.

Positions are kept the way a log-structured store keeps them: an append-only log of commits
``(group_id, topic, partition, next_offset[, committed_at])`` read with ``max`` per partition.
A repeated commit is then harmless, a lower (reset) commit never moves a start backwards, and
compaction is an idempotent merge.

Per-partition results are aggregates over the records first (one row per partition), so joins
between positions and log bounds only see partition-sized inputs. The one join that touches raw
records (``read_from``) broadcasts the per-partition starts under a checked row bound.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokenize import tokens_nonword
from tally.functions.decode import utf8_text
from tally.operators.aggregates import count_by_key
from tally.operators.ranking import top_n_per_group
from tally.operators.udaf import mean_by_sql, register_mean
from tally.session import path_exists, run_dir, shared_dir
from tally.sources.tables import read_table
from tally.sources.topics import decode_records

PARTITION_KEY = ["topic", "partition"]
POSITION_KEY = ["group_id", "topic", "partition"]
OFFSETS_SCHEMA = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def log_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): earliest offset held and log end (last offset + 1)."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("log_end")
    )


def stored_positions(offsets: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the largest committed next offset."""
    return offsets.groupBy(*POSITION_KEY).agg(F.max("next_offset").alias("committed"))


def resolve_starts(records: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` starts in each partition of ``topic`` that has records: its stored
    position if any (even below the earliest record), else the partition's earliest offset."""
    bounds = log_bounds(records.where(F.col("topic") == topic).select(*PARTITION_KEY, "offset"))
    stored = stored_positions(
        offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
    ).drop("group_id")
    return bounds.join(stored, PARTITION_KEY, "left").select(
        "topic", "partition",
        F.coalesce("committed", "earliest").alias("start_offset"),
        F.col("committed").isNotNull().alias("stored"),
    )


# Start offsets have one row per topic partition; this many rows (a few MB) are broadcast.
BROADCAST_STARTS_LIMIT = 100_000


def read_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's ``start_offset``; partitions without a start
    give nothing.

    Joining on (topic, partition) by shuffle would send all records of a partition to one task.
    The starts are therefore checkpointed (computed once, lineage cut), counted, and broadcast
    when within ``BROADCAST_STARTS_LIMIT`` rows, so the records are filtered where they are read.
    """
    shared_dir(starts.sparkSession)  # names the checkpoint folder if the session has none yet
    starts = starts.select(*PARTITION_KEY, "start_offset").checkpoint()
    if starts.count() <= BROADCAST_STARTS_LIMIT:
        starts = F.broadcast(starts)
    return records.join(starts, PARTITION_KEY, "inner") \
        .where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def next_positions(batch: DataFrame, group: str) -> DataFrame:
    """Commit rows for a processed batch: per partition read, last offset + 1."""
    return batch.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def append_commits(commits: DataFrame, store: str) -> None:
    """Append commit rows to the offsets store (a parquet folder); never overwrites."""
    commits.select(*[F.col(c) for c in ("group_id", "topic", "partition", "next_offset", "committed_at")]) \
        .write.mode("append").parquet(store)


def read_store(spark: SparkSession, store: str, base: DataFrame | None = None) -> DataFrame:
    """The offsets store, after the rows of an optional ``base`` log it continues."""
    parts = []
    if base is not None:
        parts.append(base.select("group_id", "topic", "partition", "next_offset", "committed_at"))
    if path_exists(spark, store):
        parts.append(spark.read.schema(OFFSETS_SCHEMA).parquet(store))
    if not parts:
        return spark.createDataFrame([], OFFSETS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact(log: DataFrame) -> DataFrame:
    """One current position per (group, topic, partition): the largest next offset (later
    resets do not win), the latest non-null commit time and the number of commits."""
    return log.groupBy(*POSITION_KEY).agg(
        F.max("next_offset").alias("next_offset"),
        F.max("committed_at").alias("last_commit"),
        F.count(F.lit(1)).alias("commits"),
    )


def merge_compacted(current: DataFrame, piece: DataFrame) -> DataFrame:
    """Fold a compacted piece of the log into a compacted table (an upsert by key)."""
    both = current.unionByName(piece)
    return both.groupBy(*POSITION_KEY).agg(
        F.max("next_offset").alias("next_offset"),
        F.max("last_commit").alias("last_commit"),
        F.sum("commits").cast("bigint").alias("commits"),
    )


COMPACTED_SCHEMA = (
    "group_id string, topic string, partition int, next_offset bigint, "
    "last_commit timestamp, commits bigint, v int"
)


def upsert_compacted(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Merge what is new in the commit log into the compacted table at ``table``.

    ``log`` must be read from files, which are only ever added. The names of merged files are kept
    in a table beside the positions, so each file counts once however often the log is merged.
    Versions of the positions stand side by side (partition column ``v``) and the newest one is
    current, so a failed merge leaves the previous version intact.
    """
    positions, files = f"{table}/positions", f"{table}/files"
    current, latest = spark.createDataFrame([], COMPACTED_SCHEMA), None
    if path_exists(spark, positions):
        stored = spark.read.schema(COMPACTED_SCHEMA).parquet(positions)
        latest = stored.agg(F.max("v")).first()[0]
        current = stored.where(F.col("v") == latest)
    new = log.select("*", F.col("_metadata.file_path").alias("_file"))
    if latest is not None:
        merged = spark.read.schema("_file string, v int").parquet(files).where(F.col("v") <= latest)
        new = new.join(merged, "_file", "left_anti")
    version = 0 if latest is None else latest + 1
    new.select("_file").distinct().write.mode("overwrite").parquet(f"{files}/v={version}")
    if latest is None or not new.isEmpty():
        merge_compacted(current.drop("v"), compact(new)).write.mode("overwrite").parquet(
            f"{positions}/v={version}")
        current = spark.read.schema(COMPACTED_SCHEMA).parquet(positions).where(F.col("v") == version)
    return current.drop("v")


def lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How far each committed position trails its partition's log end (may be negative)."""
    bounds = log_bounds(records.select(*PARTITION_KEY, "offset"))
    return stored_positions(offsets).join(bounds, PARTITION_KEY, "left").select(
        "group_id", "topic", "partition", "committed", "log_end",
        (F.col("log_end") - F.col("committed")).alias("lag"),
    )


def value_bytes(records: DataFrame) -> DataFrame:
    """``topic`` and the byte length of each value (null for a deleted record)."""
    return records.select("topic", F.octet_length("value").cast("bigint").alias("bytes"))


def mean_message_size(spark: SparkSession, records: DataFrame, function: str = "mergeable_mean") -> DataFrame:
    """Mean value size per topic through the user-defined mergeable mean, called from SQL."""
    register_mean(spark, function)
    return mean_by_sql(spark, value_bytes(records), ["topic"], "bytes", function,
                       "mean_bytes", "topic_value_sizes")


def key_counts(records: DataFrame) -> DataFrame:
    """Records per decoded key, null keys as one group: exposes hot keys."""
    return count_by_key(records.select(utf8_text("key").alias("key")), "key", "records")


def hot_keys(records: DataFrame, n: int = 5) -> DataFrame:
    """Per topic, the n keys with the most records (a null key counts as one key) and their
    share of the topic's records: the keys that would overload one task if records were
    grouped or joined by key without salting."""
    counts = count_by_key(records.select("topic", utf8_text("key").alias("key")),
                          ["topic", "key"], "records")
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    top = top_n_per_group(counts, "topic", [F.col("records").desc(), F.col("key").asc()], n)
    return top.join(totals, "topic").select(
        "topic", "rn", "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def value_tokens(records: DataFrame) -> DataFrame:
    """Tokens of each decoded value, split at non-word characters; a null value gives []."""
    return records.select(
        "topic", "partition", "offset",
        F.coalesce(tokens_nonword(utf8_text("value")), F.array().cast("array<string>")).alias("tokens"),
    )


def consume(spark: SparkSession, records: DataFrame, offsets: DataFrame, store: str,
            output: str, group: str, topic: str) -> DataFrame:
    """One incremental consumer run: read ``topic`` from where ``group`` stopped, write the
    decoded values to ``output``, then append the new positions to ``store``.

    ``offsets`` is the commit log so far (for example the store read back). The output is
    written before the commit, so a failure in between replays the batch (at least once);
    the (topic, partition, offset) columns let a reader drop replays. A failing commit fails
    the run.
    """
    starts = resolve_starts(records, offsets, group, topic)
    batch = read_from(records.where(F.col("topic") == topic), starts)
    run = f"{output}/run={uuid.uuid4().hex[:12]}"
    decode_records(batch).select("topic", "partition", "offset", "value").write.parquet(run)
    written = spark.read.parquet(run)
    append_commits(next_positions(written, group), store)
    return written


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")


DEFAULT_GROUP = "wordcount"
DEFAULT_TOPIC = "chat.messages"


def run_decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(_records(spark, tables_dir))


def run_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_counts(_records(spark, tables_dir))


def run_custom_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_message_size(spark, _records(spark, tables_dir))


def run_hot_keys_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_keys(_records(spark, tables_dir), 5)


def run_tokenize_nonword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_tokens(_records(spark, tables_dir))


def run_offsets_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_starts(_records(spark, tables_dir), _offsets(spark, tables_dir),
                          DEFAULT_GROUP, DEFAULT_TOPIC)


def run_offsets_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _offsets(spark, tables_dir)
    return upsert_compacted(spark, log, run_dir(spark, "offsets_compacted"))


def run_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag(_offsets(spark, tables_dir), _records(spark, tables_dir))


def run_kafka_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    starts = resolve_starts(records, _offsets(spark, tables_dir), DEFAULT_GROUP, DEFAULT_TOPIC)
    return decode_records(read_from(records.where(F.col("topic") == DEFAULT_TOPIC), starts)).select(
        "topic", "partition", "offset", "value")


def run_offsets_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole record table as one processed batch: write it, then commit its positions."""
    base = run_dir(spark, "offsets_commit")
    batch = _records(spark, tables_dir)
    decode_records(batch).write.parquet(f"{base}/output")
    store = f"{base}/offsets"
    append_commits(next_positions(spark.read.parquet(f"{base}/output"), DEFAULT_GROUP), store)
    return read_store(spark, store).select("group_id", "topic", "partition", "next_offset")


def run_kafka_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "kafka_resume")
    store = f"{base}/offsets"
    log = read_store(spark, store, base=_offsets(spark, tables_dir))
    return consume(spark, _records(spark, tables_dir), log, store, f"{base}/output",
                   DEFAULT_GROUP, DEFAULT_TOPIC)


# Reference SQL (DuckDB dialect) for the jobs above that need no byte-level decoding.
RESOLVED_STARTS_SQL = """
WITH bounds AS (
  SELECT topic, partition, min("offset") AS earliest FROM topic_records
  WHERE topic = 'chat.messages' GROUP BY topic, partition),
stored AS (
  SELECT topic, partition, max(next_offset) AS committed FROM consumer_offsets
  WHERE group_id = 'wordcount' AND topic = 'chat.messages' GROUP BY topic, partition)
SELECT b.topic, b.partition, coalesce(s.committed, b.earliest) AS start_offset,
       s.committed IS NOT NULL AS stored
FROM bounds b LEFT JOIN stored s USING (topic, partition)
"""

COMPACTED_OFFSETS_SQL = """
SELECT group_id, topic, partition, max(next_offset) AS next_offset,
       max(committed_at) AS last_commit, count(*) AS commits
FROM consumer_offsets GROUP BY group_id, topic, partition
"""

CONSUMER_LAG_SQL = """
WITH stored AS (
  SELECT group_id, topic, partition, max(next_offset) AS committed
  FROM consumer_offsets GROUP BY group_id, topic, partition),
ends AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM topic_records GROUP BY topic, partition)
SELECT s.group_id, s.topic, s.partition, s.committed, e.log_end, e.log_end - s.committed AS lag
FROM stored s LEFT JOIN ends e USING (topic, partition)
"""

NEXT_POSITIONS_SQL = """
SELECT 'wordcount' AS group_id, topic, partition, max("offset") + 1 AS next_offset
FROM topic_records GROUP BY topic, partition
"""

MEAN_MESSAGE_SIZE_SQL = """
SELECT topic, coalesce(CAST(sum(octet_length(value)) AS DOUBLE) / nullif(count(value), 0),
                       'NaN'::DOUBLE) AS mean_bytes
FROM topic_records GROUP BY topic
"""

KEY_COUNTS_SQL = "SELECT decode(key) AS key, count(*) AS records FROM topic_records GROUP BY 1"

HOT_KEYS_SQL = """
WITH c AS (SELECT topic, decode(key) AS key, count(*) AS records FROM topic_records GROUP BY 1, 2),
t AS (SELECT topic, count(*) AS total FROM topic_records GROUP BY 1)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC NULLS FIRST) AS rn,
       key, records, records / total AS share
FROM c JOIN t USING (topic) QUALIFY rn <= 5
"""
