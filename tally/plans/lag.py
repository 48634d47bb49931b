"""How far consumer groups were behind, and which offsets they can no longer read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.topics import PARTITION_KEY, POSITION_KEY, stored_positions
from tally.sources.tables import read_table

#: Offsets of a partition, and microseconds of its time, that one task looks through.
STRETCH = 1_000_000
STRETCH_MICROS = 3_600_000_000


def gaps(records: DataFrame) -> DataFrame:
    """``topic, partition, from_offset, to_offset``: unbroken runs of offsets without a record, from
    0 up to each partition's last one.

    A partition's offsets are cut into stretches, so that a long one spreads over many tasks. Each
    stretch finds the gaps between its own offsets; the gaps between stretches are found from their
    first and last offsets alone.
    """
    kept = records.select(*PARTITION_KEY, "offset", F.expr(f"offset DIV {STRETCH}").alias("stretch"))
    inside = Window.partitionBy(*PARTITION_KEY, "stretch").orderBy("offset")
    within = kept.withColumn("before", F.lag("offset").over(inside))
    ends = kept.groupBy(*PARTITION_KEY, "stretch").agg(F.min("offset").alias("offset"), F.max("offset").alias("last"))
    along = Window.partitionBy(*PARTITION_KEY).orderBy("stretch")
    between = ends.withColumn("before", F.coalesce(F.lag("last").over(along), F.lit(-1)))
    columns = [*PARTITION_KEY, (F.col("before") + 1).alias("from_offset"), (F.col("offset") - 1).alias("to_offset")]
    return within.select(*columns).union(between.select(*columns)).where("from_offset <= to_offset")


def lost_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Runs of offsets that a group has not read and that no record holds any more.

    Groups have one position per partition, so gaps meet few rows each.
    """
    return (
        stored_positions(offsets).join(gaps(records), PARTITION_KEY)
        .where(F.col("to_offset") >= F.col("committed"))
        .withColumn("from_offset", F.greatest("from_offset", "committed"))
        .select(*POSITION_KEY, "from_offset", "to_offset",
                (F.col("to_offset") - F.col("from_offset") + 1).alias("lost"))
    )


def _reached(commits: DataFrame, records: DataFrame, at: str, value: str, best: str, stretch: int) -> DataFrame:
    """The commits, with the ``best`` (max or min) ``value`` of all records of their partition whose
    ``at`` is no larger than theirs.

    A partition is cut into stretches of ``at``. Within one, records and commits are looked through in
    order; what earlier stretches hold is known from one row of each.
    """
    choose = {"max": (F.max, F.greatest), "min": (F.min, F.least)}
    over, of_two = choose[best]
    both = records.select(*PARTITION_KEY, at, value).withColumn("is_commit", F.lit(False)).unionByName(
        commits.withColumn("is_commit", F.lit(True)), allowMissingColumns=True
    ).withColumn("stretch", F.floor(F.col(at) / stretch))
    inside = Window.partitionBy(*PARTITION_KEY, "stretch").orderBy(at, "is_commit").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    along = Window.partitionBy(*PARTITION_KEY).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy(*PARTITION_KEY, "stretch").agg(over(value).alias("own")).select(
        *PARTITION_KEY, "stretch", over("own").over(along).alias("earlier"))
    return (
        both.withColumn(value, over(value).over(inside)).where("is_commit")
        .join(earlier, [*PARTITION_KEY, "stretch"])
        .withColumn(value, of_two(value, "earlier"))
        .drop("is_commit", "stretch", "earlier")
    )


def lag_history(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group was behind the end of the log at each of its commits.

    The oldest record not read by then is the oldest of all that lie at or after the position, if it
    had been sent by then. So it is found by offset alone, like the end of the log by time alone.
    """
    commits = offsets.select(*POSITION_KEY, "committed_at", "next_offset").dropna(
        subset=["committed_at"]).distinct()
    sent = records.select(*PARTITION_KEY, "offset", F.unix_micros("timestamp").alias("sent"),
                          (-F.col("offset")).alias("back"))
    timed = commits.withColumn("sent", F.unix_micros("committed_at"))
    ended = _reached(timed, sent, "sent", "offset", "max", STRETCH_MICROS).withColumnsRenamed(
        {"offset": "last", "sent": "committed"})
    ended = ended.withColumn("back", -F.col("next_offset"))
    both = _reached(ended, sent, "back", "sent", "min", STRETCH)
    end = F.col("last") + 1
    return both.select(
        *POSITION_KEY, "committed_at", "next_offset", end.alias("log_end"),
        (end - F.col("next_offset")).alias("lag"),
        F.when(F.col("sent") <= F.col("committed"), F.timestamp_micros("sent")).alias("oldest_unread"))


def run_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_history(read_table(spark, tables_dir, "consumer_offsets"),
                       read_table(spark, tables_dir, "topic_records"))


def run_lost_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_offsets(read_table(spark, tables_dir, "consumer_offsets"),
                        read_table(spark, tables_dir, "topic_records"))


# Reference SQL (DuckDB dialect), used by the tests.
LOST_OFFSETS_SQL = """
WITH positions AS (
  SELECT group_id, topic, partition, max(next_offset) AS committed FROM consumer_offsets GROUP BY ALL),
missing AS (
  SELECT topic, partition,
         coalesce(lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset"), -1) + 1 AS first,
         "offset" - 1 AS last
  FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records))
SELECT group_id, topic, partition, greatest(first, committed) AS from_offset, last AS to_offset,
       last - greatest(first, committed) + 1 AS lost
FROM positions JOIN missing USING (topic, partition)
WHERE first <= last AND last >= committed
"""

LAG_HISTORY_SQL = """
WITH commits AS (
  SELECT DISTINCT group_id, topic, partition, committed_at, next_offset
  FROM consumer_offsets WHERE committed_at IS NOT NULL)
SELECT group_id, topic, partition, committed_at, next_offset, last + 1 AS log_end,
       last + 1 - next_offset AS lag, oldest_unread
FROM (
  SELECT c.group_id, c.topic, c.partition, c.committed_at, c.next_offset, max(r."offset") AS last,
         min(r."timestamp") FILTER (WHERE r."offset" >= c.next_offset) AS oldest_unread
  FROM commits c LEFT JOIN topic_records r
    ON r.topic = c.topic AND r.partition = c.partition AND r."timestamp" <= c.committed_at
  GROUP BY c.group_id, c.topic, c.partition, c.committed_at, c.next_offset)
"""
