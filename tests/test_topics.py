"""Consumer offsets on made-up records: resolve, consume, commit, compact and lag."""

import datetime as dt

from pyspark.sql import functions as F

from tally.plans import topics

T0 = dt.datetime(2024, 3, 1)


def _offsets(spark, rows):
    return spark.createDataFrame(
        [(g, t, p, o, c) for g, t, p, o, c in rows], topics.OFFSETS_SCHEMA
    )


RECORDS = [("t", 0, 10, "a"), ("t", 0, 11, "b"), ("t", 0, 12, "c"), ("t", 1, 5, "d"), ("t", 2, 7, "e"),
           ("u", 0, 1, "x")]
OFFSETS = [("g", "t", 0, 12, T0), ("g", "t", 0, 11, None), ("g", "t", 0, 12, T0), ("g", "t", 1, 3, T0),
           ("g", "t", 9, 40, T0), ("h", "t", 2, 8, T0)]


def test_compaction_follows_a_growing_log(spark, tmp_path):
    folder, table = str(tmp_path / "log"), str(tmp_path / "compacted")
    log = _offsets(spark, OFFSETS)

    def merged():
        return sorted(map(tuple, topics.upsert_compacted(spark, spark.read.parquet(folder), table).collect()))

    for part in (F.col("partition") == 0, F.col("partition") != 0, F.col("partition") == 0):
        log.where(part).write.mode("append").parquet(folder)
        whole = sorted(map(tuple, topics.compact(spark.read.parquet(folder)).collect()))
        assert merged() == whole
        assert merged() == whole  # nothing new
