"""Streaming jobs on a made-up line stream of five ticks, 3 s apart, one file per tick."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.streaming import jobs
from tally.streaming.batches import BatchTable, PartialCounts
from tally.streaming.sources import file_stream, line_stream
from tally.streaming.ticks import TickResults, as_queries, as_tasks, per_tick

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TICKS = [["a b a"], ["b c"], [], ["a"], ["c"]]
SCHEMA = "value string, ts timestamp"


def _stage(folder, ticks=TICKS, first=0):
    os.makedirs(folder, exist_ok=True)
    for k, lines in enumerate(ticks[first:], start=first):
        table = pa.table({"value": pa.array(lines, pa.string()),
                          "ts": pa.array([T0 + dt.timedelta(seconds=3 * k)] * len(lines),
                                         pa.timestamp("us", tz="UTC"))})
        path = os.path.join(folder, f"tick-{k}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))


def _stream(spark, folder):
    return file_stream(spark, folder, SCHEMA, files_per_batch=1)


def _sec(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())


def test_per_tick_counts_carry_nothing_over(spark, tmp_path):
    _stage(str(tmp_path / "in"))
    partials = BatchTable(str(tmp_path / "partials"))
    jobs.tick_word_count_stream(_stream(spark, str(tmp_path / "in")), "ts", 3, partials,
                                str(tmp_path / "ck"), BatchTable(str(tmp_path / "shown")))
    got = {(_sec(r.batch_start), r.word): r["count"] for r in jobs.tick_word_count_result(spark, partials).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (3, "b"): 1, (3, "c"): 1, (9, "a"): 1, (12, "c"): 1}


def test_running_snapshot_after_every_batch_and_restart(spark, tmp_path):
    folder, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    snapshots = BatchTable(str(tmp_path / "snap"))
    _stage(folder, TICKS[:4])
    jobs.running_word_count_stream(_stream(spark, folder), snapshots, ck)
    assert {r.word: r["count"] for r in snapshots.latest(spark).collect()} == {"a": 3, "b": 2, "c": 1}
    _stage(folder, TICKS, first=4)
    query = jobs.running_word_count_stream(_stream(spark, folder), snapshots, ck)
    assert len(query.recentProgress) == 1  # exactly one batch follows the restart
    assert {r.word: r["count"] for r in snapshots.latest(spark).collect()} == {"a": 3, "b": 2, "c": 2}
    # Each run keeps its newest two snapshots: batches 2 and 3 of the first run, batch 4 after.
    per_batch = snapshots.read(spark).groupBy("batch_id").agg(F.sum("count").alias("n")).collect()
    assert sorted((r.batch_id, r.n) for r in per_batch) == [(2, 5), (3, 6), (4, 7)]


def test_sliding_windows_of_twelve_seconds_every_three(spark, tmp_path):
    _stage(str(tmp_path / "in"))
    partials = BatchTable(str(tmp_path / "partials"))
    jobs.sliding_word_count_stream(_stream(spark, str(tmp_path / "in")), "ts", partials, str(tmp_path / "ck"))
    got = {}
    for r in jobs.sliding_word_count_result(spark, partials).collect():
        assert _sec(r.window_end) - _sec(r.window_start) == 12
        got.setdefault(_sec(r.window_end) // 3 - 1, {})[r.word] = r["count"]
    assert got == {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2, "c": 1}, 2: {"a": 2, "b": 2, "c": 1},
                   3: {"a": 3, "b": 2, "c": 1}, 4: {"a": 1, "b": 1, "c": 2}, 5: {"a": 1, "c": 1},
                   6: {"a": 1, "c": 1}, 7: {"c": 1}}


def test_windows_are_summed_in_one_shuffle_also_over_the_ends_of_stretches(spark):
    """Ticks around the end of a stretch, most of them counted in two parts."""
    end = 1_704_067_200  # a multiple of the stretch and of an hour
    parts = [(end + 3 * k, word, 1 + (k + part) % 3) for k in (-5, -4, -2, -1, 0, 1, 4, 9) for word in "ab"
             for part in range(2 if word == "a" else 1)]
    counts = spark.createDataFrame(parts, "t bigint, word string, count bigint").select(
        F.timestamp_seconds("t").alias("batch_start"), "word", "count")
    expected = {}
    for second, word, count in parts:
        for start in range(second - 9, second + 1, 3):
            expected[start, word] = expected.get((start, word), 0) + count
    windows = jobs.windows_of_ticks(counts, 12, 3, "word")
    rows = windows.select(F.unix_seconds("window_start"), "word", "count").collect()
    assert len(rows) == len(expected) and {(r[0], r[1]): r[2] for r in rows} == expected
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_replay_keeps_batch_ids_and_a_replayed_batch_overwrites(spark, tmp_path):
    _stage(str(tmp_path / "in"))
    table = BatchTable(str(tmp_path / "out"))
    jobs.replay_stream(_stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck"))
    rows = table.read(spark).collect()
    assert sorted((r.batch_id, r.value) for r in rows) == [(0, "a b a"), (1, "b c"), (3, "a"), (4, "c")]
    replayed = spark.createDataFrame([("b c", None)], SCHEMA)
    table.write(replayed, 1)
    assert table.read(spark).where("batch_id = 1").count() == 1


def test_live_top_ads_equals_the_batch_ranking(spark, tmp_path):
    lines = ["1000 p1 c1 u1 7", "1001 p1 c1 u1 7", "1002 p1 c2 u2 7", "1003 p1 c1 u3 5", "1004 p1 c2 u4 5",
             "1005 p1 c1 u5 9", "1006 p1 c1 u6 10", "1007 p2 c3 u1 5 extra", "1008 p1 c1 u9 9"]
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    for i in range(0, len(lines), 2):
        path = os.path.join(folder, f"f{i}.parquet")
        pq.write_table(pa.table({"line": lines[i:i + 2]}), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    snapshots = BatchTable(str(tmp_path / "snap"))
    jobs.live_top_ads_stream(file_stream(spark, folder, "line string", files_per_batch=1),
                             snapshots, str(tmp_path / "ck"))
    got = {tuple(r) for r in snapshots.latest(spark).select("province", "ad", "clicks", "rn").collect()}
    assert got == {("p1", "7", 3, 1), ("p1", "5", 2, 2), ("p1", "9", 2, 3), ("p2", "5", 1, 1)}


def test_line_stream_keeps_lines_as_stored(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.txt").write_bytes("x \r\n\n\ty  z\n".encode())
    table = BatchTable(str(tmp_path / "out"))
    jobs.replay_stream(line_stream(spark, str(folder)), table, str(tmp_path / "ck"))
    got = sorted((r.value, r.file_name) for r in table.read(spark).collect())
    assert got == sorted([("x \r", "a.txt"), ("", "a.txt"), ("\ty  z", "a.txt")])


def test_five_batches_of_one_to_ten_count_each_key_once_per_batch(spark, tmp_path):
    from tally.operators.aggregates import count_by_key

    folder = tmp_path / "queue"
    folder.mkdir()
    for b in range(5):
        path = str(folder / f"b{b}.parquet")
        pq.write_table(pa.table({"value": pa.array(range(1, 11), pa.int32())}), path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))
    table = BatchTable(str(tmp_path / "counts"))
    jobs.per_batch(file_stream(spark, str(folder), "value int", files_per_batch=1),
                   lambda df: count_by_key(df, "value", "count"), table, str(tmp_path / "ck"))
    rows = table.read(spark).collect()
    assert sorted({r.batch_id for r in rows}) == [0, 1, 2, 3, 4]
    assert all(r["count"] == 1 for r in rows) and len(rows) == 50


def test_partial_counts_compaction_keeps_the_totals(spark, tmp_path):
    from tally.streaming.batches import PartialCounts

    table, ck = PartialCounts(str(tmp_path / "p"), ["word"]), tmp_path / "ck"
    (ck / "commits").mkdir(parents=True)
    (ck / "commits" / "2").touch()
    for b, rows in enumerate([[("a", 2), ("b", 1)], [("b", 1), ("c", 1)], [("a", 1)]]):
        table.write(spark.createDataFrame(rows, "word string, count bigint"), b)
    expected = {"a": 3, "b": 2, "c": 1}
    assert {r.word: r["count"] for r in table.merged(spark).collect()} == expected
    assert table.compact(spark, str(ck)) == 2 and table.compact(spark, str(ck)) == 2
    assert {r.word: r["count"] for r in table.merged(spark).collect()} == expected
    table.write(spark.createDataFrame([("c", 4)], "word string, count bigint"), 3)
    assert {r.word: r["count"] for r in table.merged(spark).collect()} == {"a": 3, "b": 2, "c": 5}
    assert table.compact(spark, str(ck)) == 2  # batch 3 is not finished yet
    (ck / "commits" / "3").touch()
    assert table.compact(spark, str(ck)) == 3
    assert {r.word: r["count"] for r in table.merged(spark).collect()} == {"a": 3, "b": 2, "c": 5}


def test_watermarked_windows_emit_closed_windows_once(spark, tmp_path):
    _stage(str(tmp_path / "in"))
    table = BatchTable(str(tmp_path / "out"))
    jobs.watermarked_window_word_count_stream(_stream(spark, str(tmp_path / "in")), "ts", "0 seconds",
                                              table, str(tmp_path / "ck"))
    got = {}
    for r in table.read(spark).collect():
        got.setdefault(_sec(r.window_end) // 3 - 1, {})[r.word] = r["count"]
    # With no delay only windows ending by the last event time (tick 4, at 12 s) have closed.
    assert got == {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2, "c": 1}, 2: {"a": 2, "b": 2, "c": 1},
                   3: {"a": 3, "b": 2, "c": 1}}


def test_files_are_numbered_as_logical_batches_across_micro_batches_and_restarts(spark, tmp_path):
    folder, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    table = BatchTable(str(tmp_path / "out"), column="micro_batch")
    ledger = BatchTable(str(tmp_path / "files"), column="micro_batch")
    _stage(folder, TICKS[:3])

    def stream():
        return file_stream(spark, folder, SCHEMA, files_per_batch=2).withColumn(
            "file_name", F.col("_metadata.file_path"))

    jobs.replay_files_stream(stream(), table, ledger, ck, order=("ts",))
    _stage(folder, TICKS, first=3)
    jobs.replay_files_stream(stream(), table, ledger, ck, order=("ts",))
    got = sorted((r.batch_id, r.value) for r in table.read(spark).collect())
    # Files holding rows are numbered in order; the empty tick-2 file has none to number.
    assert got == [(0, "a b a"), (1, "b c"), (2, "a"), (3, "c")]


def test_json_line_stream_keeps_values_and_microsecond_times(spark, tmp_path):
    import json

    from tally.streaming.sources import json_line_stream

    folder = tmp_path / "inbox"
    folder.mkdir()
    # Lines made up for the test, with white space and letters that must come back exactly.
    rows = [("a \r", "2024-03-01T00:00:00.000001Z"), ("\ttab  é 你", "2024-03-01T23:59:59.999999Z"), ("", "2024-03-02T00:00:00.000000Z")]
    with open(folder / "f.json", "w", encoding="utf-8", newline="") as out:
        for value, sent in rows:
            out.write(json.dumps({"value": value, "sent_at": sent}, ensure_ascii=False) + "\n")
    table = BatchTable(str(tmp_path / "out"))
    jobs.replay_stream(json_line_stream(spark, str(folder), "value string, sent_at timestamp"),
                       table, str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in table.read(spark).select("value", F.unix_micros("sent_at")).collect())
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    expected = sorted((v, (dt.datetime.fromisoformat(s.replace("Z", "+00:00")) - epoch) // dt.timedelta(microseconds=1))
                      for v, s in rows)
    assert got == expected


def _distinct_in_pandas(tick):
    import pandas as pd

    return pd.DataFrame({"different": [tick["value"].nunique()], "lines": [len(tick)]})


def _distinct_in_spark(tick):
    return tick.agg(F.countDistinct("value").alias("different"), F.count("*").alias("lines"))


@pytest.mark.parametrize("function", [as_tasks(_distinct_in_pandas), as_queries(_distinct_in_spark)])
def test_function_sees_whole_ticks_also_when_split_over_micro_batches(spark, tmp_path, function):
    folder = str(tmp_path / "in")
    start = dt.datetime(2024, 3, 1)
    # the first tick comes in three parts; the last one is in another hour and large
    for rows in ([(0, "a")], [(4, "x")], [(1, "b")], [(2, "a")], [(3600, str(i % 700)) for i in range(5000)]):
        timed = [(value, start + dt.timedelta(seconds=second)) for second, value in rows]
        spark.createDataFrame(timed, "value string, ts timestamp").coalesce(1).write.mode("append").parquet(folder)
    results = TickResults(str(tmp_path / "out"), "different bigint, lines bigint")
    per_tick(file_stream(spark, folder, "value string, ts timestamp", files_per_batch=1), "ts", 3,
             function, results, str(tmp_path / "ck"))
    got = sorted((_sec(r.batch_start), r.different, r.lines) for r in results.read(spark).collect())
    first = _sec(start)
    assert got == [(first, 2, 3), (first + 3, 1, 1), (first + 3600, 700, 5000)]


def test_rows_of_an_hour_lie_in_few_files(spark, tmp_path):
    folder, hours = str(tmp_path / "in"), 12
    start = dt.datetime(2024, 3, 1)
    timed = [(str(i), start + dt.timedelta(hours=i % hours, seconds=i)) for i in range(960)]
    spark.createDataFrame(timed, "value string, ts timestamp").repartition(8).write.parquet(folder)
    results = TickResults(str(tmp_path / "out"), "different bigint, lines bigint")
    per_tick(spark.readStream.schema("value string, ts timestamp").option("maxFilesPerTrigger", 8).parquet(folder),
             "ts", 3600, as_tasks(_distinct_in_pandas), results, str(tmp_path / "ck"))
    assert sum(r.lines for r in results.read(spark).collect()) == 960
    assert len(list((tmp_path / "out" / "rows").rglob("*.parquet"))) <= hours + 8


def test_ticks_without_rows_have_no_results(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    results = TickResults(str(tmp_path / "out"), "different bigint, lines bigint")
    per_tick(file_stream(spark, str(folder), "value string, ts timestamp"), "ts", 3,
             as_tasks(_distinct_in_pandas), results, str(tmp_path / "ck"))
    assert results.read(spark).collect() == []


def test_preview_shows_whole_counts_of_split_ticks(spark, tmp_path):
    folder = str(tmp_path / "in")
    start = dt.datetime(2024, 3, 1)
    for line in ("a b c", "a b", "a"):
        spark.createDataFrame([(line, start)], "value string, ts timestamp").coalesce(1).write.mode(
            "append").parquet(folder)
    partials = PartialCounts(str(tmp_path / "partials"), jobs.TICK_KEYS)
    jobs.tick_word_count_stream(file_stream(spark, folder, "value string, ts timestamp", files_per_batch=1),
                                "ts", 3, partials, str(tmp_path / "ck"))
    shown = jobs.preview_ticks(spark, partials, str(tmp_path / "shown"), rows=2)
    assert sorted((r.word, r["count"]) for r in shown.collect()) == [("a", 3), ("b", 2)]
    assert jobs.preview_ticks(spark, partials, str(tmp_path / "none"), since=2).count() == 0


def test_preview_of_every_tick_joins_nothing(spark, tmp_path):
    partials = PartialCounts(str(tmp_path / "partials"), jobs.TICK_KEYS)
    for batch, counts in enumerate([[(0, "a", 1), (0, "b", 2), (3, "c", 1)], [(0, "a", 2)]]):
        partials.write(spark.createDataFrame(counts, "t bigint, word string, count bigint").select(
            F.timestamp_seconds("t").alias("batch_start"), "word", "count"), batch)
    every, later = (jobs.first_of_ticks(spark, partials, 1, since) for since in (-1, 0))
    assert sorted((r.word, r["count"]) for r in every.collect()) == [("a", 3), ("c", 1)]
    assert [(r.word, r["count"]) for r in later.collect()] == [("a", 3)]
    assert "Join" not in every._jdf.queryExecution().optimizedPlan().toString()
