"""Properties on random made-up inputs: results independent of partitioning and batching."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tally.plans import ads
from tally.streaming import jobs
from tally.streaming.batches import BatchTable, PartialCounts
from tally.streaming.sources import file_stream

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
WORDS = ["a", "b", "c", "", "é", "x_1", "Hi,", "\t"]


def test_top_ads_do_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    lines = [f"{i} p{rng.randint(0, 3)} c u {rng.choice(['1', '2', '3', '10', '9'])}" for i in range(3000)]
    base = spark.createDataFrame([(l,) for l in lines], "line string")
    results = [sorted(tuple(r) for r in ads.rank_ads(ads.clicks(base.repartition(n))).collect())
               for n in (1, 3, 13)]
    assert results[0] == results[1] == results[2]


def _random_stream_files(folder, files=6, lines_per_file=40, seed=2):
    rng = random.Random(seed)
    os.makedirs(folder, exist_ok=True)
    total = 0
    for f in range(files):
        values, times = [], []
        for _ in range(lines_per_file):
            values.append(" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 5))))
            # Times run forward with some lines up to 20 s late.
            times.append(T0 + dt.timedelta(seconds=f * 30 + rng.randint(-20, 30),
                                           microseconds=rng.randint(0, 999999)))
        path = os.path.join(folder, f"f{f}.parquet")
        pq.write_table(pa.table({"value": pa.array(values, pa.string()),
                                 "ts": pa.array(times, pa.timestamp("us", tz="UTC"))}), path)
        os.utime(path, (1_000_000 + f, 1_000_000 + f))
        total += len(values)
    return total


def test_batch_running_and_sliding_counts_agree(spark, tmp_path):
    folder = str(tmp_path / "in")
    _random_stream_files(folder)

    def stream():
        return file_stream(spark, folder, "value string, ts timestamp", files_per_batch=2)

    ticks = PartialCounts(str(tmp_path / "ticks"), jobs.TICK_KEYS)
    jobs.tick_word_count_stream(stream(), "ts", 3, ticks, str(tmp_path / "ck1"))
    snapshots = BatchTable(str(tmp_path / "snap"))
    jobs.running_word_count_stream(stream(), snapshots, str(tmp_path / "ck2"), keep=None)
    windows = PartialCounts(str(tmp_path / "win"), jobs.TICK_KEYS)
    jobs.sliding_word_count_stream(stream(), "ts", windows, str(tmp_path / "ck3"))

    per_tick = jobs.tick_word_count_result(spark, ticks).groupBy("word").agg(F.sum("count").alias("n"))
    running = {r.word: r["count"] for r in snapshots.latest(spark).collect()}
    assert {r.word: r.n for r in per_tick.collect()} == running
    sliding = jobs.sliding_word_count_result(spark, windows).groupBy("word").agg(F.sum("count").alias("n"))
    assert {r.word: r.n for r in sliding.collect()} == {w: 4 * n for w, n in running.items()}
    assert snapshots.read(spark).select("batch_id").distinct().count() == 3
