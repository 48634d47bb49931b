"""Streaming jobs over line, click-log and broker-record streams.

Counting by event time is done per micro-batch into partial counts keyed by batch id (see
``PartialCounts``) and merged when read. Counts are additive, so the merge is exact for any batch
boundaries, late rows always count, and no state has to be kept or expired. Running totals,
which must emit a full snapshot after every batch, use Structured Streaming's state store in
``complete`` mode; the live top-n keeps only changed counts (``update`` mode) and merges them
into the previous top-n, which is exact because counts only grow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tally.functions.clicklog import FAIL, parse_clicks
from tally.functions.decode import utf8_text
from tally.functions.tokenize import tokens_nonword, tokens_space
from tally.operators.aggregates import count_by_key
from tally.plans.ads import rank_ads
from tally.plans.topics import append_commits, next_positions
from tally.sources.topics import decode_records
from tally.streaming.batches import (
    BatchTable, PartialCounts, RecordArchive, batch_writer, in_order, merged_counts,
    per_file, preview, run_available, stream_id, transformed,
)

PREVIEW_ROWS = 10


def _tokens(text: Column | str, nonword: bool) -> Column:
    return tokens_nonword(text) if nonword else tokens_space(text)


def record_text(records: DataFrame) -> DataFrame:
    """Broker records as ``timestamp, value`` with the value decoded from UTF-8."""
    return records.select("timestamp", utf8_text("value").alias("value"))


# ---- batch functions applied to each micro-batch -----------------------------------------

def tick_word_counts(lines: DataFrame, time_col: str, seconds: int, text_col: str = "value",
                     nonword: bool = False) -> DataFrame:
    """``batch_start, word, count``: tokens per tumbling tick of ``seconds`` of event time."""
    words = lines.select(
        F.window(time_col, f"{int(seconds)} seconds").start.alias("batch_start"),
        F.explode(_tokens(text_col, nonword)).alias("word"),
    )
    return count_by_key(words, ["batch_start", "word"], "count")


def tick_key_counts(df: DataFrame, time_col: str, seconds: int, key: str,
                    count_name: str = "count") -> DataFrame:
    """``batch_start, <key>, <count>``: rows per key and tumbling tick of ``seconds``."""
    tick = F.window(time_col, f"{int(seconds)} seconds").start
    return count_by_key(df.select(tick.alias("batch_start"), key), ["batch_start", key], count_name)


#: Windows are summed in stretches of this many times their length.
STRETCH = 300


def windows_of_ticks(counts: DataFrame, length: int, slide: int, key: str,
                     count_name: str = "count") -> DataFrame:
    """``window_start, window_end, <key>, <count>`` over windows of ``length`` seconds every
    ``slide`` seconds, from counts per tick of ``slide`` seconds, of which a tick may have several.

    The counts are shuffled once, by key and stretch of time, before they are spread over windows. A
    tick gives the windows that hold it and no earlier tick of its key; what later ticks add to
    them is summed over the ticks that follow.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    span, back = length * STRETCH, length - slide
    tick = F.unix_seconds("batch_start")
    stretches = F.sequence(F.floor((tick - back) / span), F.floor(tick / span))
    placed = counts.select(tick.alias("_tick"), key, F.col(count_name).alias("_count"),
                           F.explode(stretches).alias("_stretch"))
    ticks = Window.partitionBy("_stretch", key).orderBy("_tick")
    sums = F.array(*(F.sum("_count").over(ticks.rangeBetween(0, ahead)) for ahead in range(back, -1, -slide)))
    spread = placed.select("_stretch", "_tick", key, F.lag("_tick").over(ticks).alias("_before"), sums.alias("_sums"))
    start = F.col("_tick") - F.col("_earlier") * slide
    return (
        spread.select("*", F.posexplode("_sums").alias("_earlier", "_sum")).withColumn("_start", start)
        .where("_before IS NULL OR _before < _start").where(F.floor(F.col("_start") / span) == F.col("_stretch"))
        .select(F.timestamp_seconds("_start").alias("window_start"),
                F.timestamp_seconds(F.col("_start") + length).alias("window_end"),
                key, F.col("_sum").cast("bigint").alias(count_name))
    )


# ---- streaming queries -------------------------------------------------------------------

def per_batch_writer(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], table: BatchTable,
                     checkpoint: str, shown: BatchTable | None = None,
                     preview_rows: int = PREVIEW_ROWS) -> DataStreamWriter:
    """The writer of :func:`per_batch`, to start with any trigger."""
    actions = [table.write]
    if preview_rows:
        actions.append(preview(preview_rows, shown))
    return batch_writer(stream, transformed(fn, in_order(*actions)), checkpoint)


def per_batch(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], table: BatchTable,
              checkpoint: str, shown: BatchTable | None = None,
              preview_rows: int = PREVIEW_ROWS) -> StreamingQuery:
    """Apply the batch function ``fn`` to every micro-batch and keep its result per batch,
    printing the first ``preview_rows`` rows of each batch's result (and keeping them in ``shown``
    when given). Runs until the source is drained."""
    return run_available(per_batch_writer(stream, fn, table, checkpoint, shown, preview_rows))


def tick_word_count_writer(stream: DataFrame, time_col: str, seconds: int, partials: BatchTable,
                           checkpoint: str, nonword: bool = False) -> DataStreamWriter:
    """The writer of :func:`tick_word_count_stream`, to start with any trigger."""
    return per_batch_writer(
        stream, lambda df: tick_word_counts(df, time_col, seconds, nonword=nonword), partials,
        checkpoint, preview_rows=0)


def tick_word_count_stream(stream: DataFrame, time_col: str, seconds: int, partials: BatchTable,
                           checkpoint: str, nonword: bool = False) -> StreamingQuery:
    """Word counts per tick of event time, one partial count table row per batch and word."""
    return run_available(
        tick_word_count_writer(stream, time_col, seconds, partials, checkpoint, nonword))


def first_of_ticks(spark: SparkSession, partials: BatchTable, rows: int = PREVIEW_ROWS,
                   since: int = -1) -> DataFrame:
    """The ``rows`` most frequent words of each tick, numbered by ``rn``.

    They are taken from a tick's whole counts, also if its lines came in several micro-batches.
    ``since`` leaves out the ticks that no micro-batch after it has touched.
    """
    counts = tick_word_count_result(spark, partials)
    if since >= 0:
        touched = partials.read(spark).where(F.col("batch_id") > since).select("batch_start").distinct()
        counts = counts.join(touched, "batch_start", "left_semi")
    first = Window.partitionBy("batch_start").orderBy(F.desc("count"), "word")
    return counts.withColumn("rn", F.row_number().over(first)).where(F.col("rn") <= rows)


def preview_ticks(spark: SparkSession, partials: BatchTable, folder: str, rows: int = PREVIEW_ROWS,
                  since: int = -1) -> DataFrame:
    """Write the :func:`first_of_ticks` to the new ``folder`` and print a few."""
    first_of_ticks(spark, partials, rows, since).write.parquet(folder)
    shown = spark.read.parquet(folder)
    shown.show(rows)
    return shown


TICK_KEYS = ("batch_start", "word")


def tick_word_count_result(spark: SparkSession, partials: BatchTable) -> DataFrame:
    return merged_counts(_parts(spark, partials), TICK_KEYS)


def _parts(spark: SparkSession, partials: BatchTable) -> DataFrame:
    """Counts per tick, one for each micro-batch that has touched it."""
    return partials.parts(spark) if isinstance(partials, PartialCounts) else partials.read(spark)


def sliding_word_count_stream(stream: DataFrame, time_col: str, partials: BatchTable,
                              checkpoint: str, slide: int = 3,
                              nonword: bool = False) -> StreamingQuery:
    """Word counts per tick of ``slide`` seconds, from which the windows are read."""
    return per_batch(stream, lambda df: tick_word_counts(df, time_col, slide, nonword=nonword),
                     partials, checkpoint, preview_rows=0)


def sliding_word_count_result(spark: SparkSession, partials: BatchTable, length: int = 12,
                              slide: int = 3) -> DataFrame:
    return windows_of_ticks(_parts(spark, partials), length, slide, "word")


def sliding_count_stream(stream: DataFrame, time_col: str, key: str, partials: BatchTable,
                         checkpoint: str, slide: int = 3,
                         count_name: str = "records") -> StreamingQuery:
    """Rows per key and tick of ``slide`` seconds, from which the windows are read."""
    return per_batch(stream, lambda df: tick_key_counts(df, time_col, slide, key, count_name),
                     partials, checkpoint, preview_rows=0)


def sliding_count_result(spark: SparkSession, partials: BatchTable, key: str, length: int = 12,
                         slide: int = 3, count_name: str = "records") -> DataFrame:
    return windows_of_ticks(_parts(spark, partials), length, slide, key, count_name)


def running_count_stream(keys: DataFrame, key_cols: Sequence[str], snapshots: BatchTable,
                         checkpoint: str, count_name: str = "count",
                         keep: int | None = 2) -> StreamingQuery:
    """Running count per key since the start, kept in the checkpointed state store; after
    every batch the full snapshot of all keys is written.

    With ``keep``, only the newest ``keep`` snapshots this run wrote are kept: older ones it
    wrote are removed once a newer one is complete (snapshots of earlier runs are left alone).
    """
    counts = keys.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name))
    written: list[int] = []

    def write_snapshot(df: DataFrame, batch_id: int) -> None:
        snapshots.write(df, batch_id)
        if batch_id not in written:
            written.append(batch_id)
        while keep is not None and len(written) > keep:
            snapshots.remove(df.sparkSession, written.pop(0))

    return run_available(batch_writer(counts, write_snapshot, checkpoint, "complete"))


def running_word_count_stream(lines: DataFrame, snapshots: BatchTable, checkpoint: str,
                              text_col: str = "value", nonword: bool = False,
                              keep: int | None = 2) -> StreamingQuery:
    words = lines.select(F.explode(_tokens(text_col, nonword)).alias("word"))
    return running_count_stream(words, ["word"], snapshots, checkpoint, keep=keep)


def live_top_ads_stream(lines: DataFrame, snapshots: BatchTable, checkpoint: str,
                        n: int = 3, mode: str = FAIL) -> StreamingQuery:
    """Keep the n most-clicked ads per province up to date as click-log lines arrive.

    Click counts per (province, ad) live in the checkpointed state store; each batch delivers
    only the pairs whose count changed. Counts only grow, so a province's new top n is the top
    n of its previous top n and its changed pairs, and one small snapshot per batch suffices.
    """
    counts = count_by_key(parse_clicks(lines, "line", mode), ["province", "ad"], "clicks")

    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = snapshots.before(spark, batch_id)
        pool = changed.select("province", "ad", "clicks")
        if previous is not None:
            pool = pool.unionByName(previous.select("province", "ad", "clicks"))
        latest = pool.groupBy("province", "ad").agg(F.max("clicks").alias("clicks"))
        snapshots.write(rank_ads(latest, n), batch_id)

    return run_available(batch_writer(counts, merge, checkpoint, "update"))


def replay_stream(stream: DataFrame, table: BatchTable, checkpoint: str) -> StreamingQuery:
    """Copy a stream into a table, keeping each row's batch id."""
    return run_available(batch_writer(stream, table.write, checkpoint))


def logged_batches_stream(stream: DataFrame, data: BatchTable, log: BatchTable, checkpoint: str,
                          group: str = "file_name") -> StreamingQuery:
    """Per batch: first append the rows to the data table, then one log row per ``group``
    value with its number of rows. The log row exists only once its data is written."""

    def log_rows(df: DataFrame, batch_id: int) -> None:
        log.write(df.groupBy(group).agg(F.count(F.lit(1)).alias("lines")), batch_id)

    return run_available(batch_writer(stream, in_order(data.write, log_rows), checkpoint))


def replay_files_stream(stream: DataFrame, table: BatchTable, ledger: BatchTable,
                        checkpoint: str, order: Sequence[str] = ("sent_at",)) -> StreamingQuery:
    """Copy a stream of stored files into ``table``, each row tagged with its file's logical
    batch id (files numbered in ``order``); ``table`` and ``ledger`` are keyed by micro-batch."""
    return run_available(batch_writer(stream, per_file(table.write, ledger, order), checkpoint))


def preview_files_stream(stream: DataFrame, shown: BatchTable, ledger: BatchTable,
                         checkpoint: str, order: Sequence[str] = ("sent_at",),
                         rows: int = PREVIEW_ROWS) -> StreamingQuery:
    """Show (and keep) up to ``rows`` rows of every stored file, each file a logical batch."""
    action = per_file(preview(rows, shown, group="batch_id"), ledger, order)
    return run_available(batch_writer(stream, action, checkpoint))


def logged_files_stream(stream: DataFrame, data: BatchTable, log: BatchTable, ledger: BatchTable,
                        checkpoint: str, order: Sequence[str] = ("sent_at",)) -> StreamingQuery:
    """Per logical batch (one stored file): append its rows to ``data``, then one row
    ``batch_id, file_name, lines`` to ``log``; a log row is written only after its data."""

    def log_rows(df: DataFrame, micro_batch: int) -> None:
        log.write(df.groupBy("batch_id", "file_name").agg(F.count(F.lit(1)).alias("lines")), micro_batch)

    action = per_file(in_order(data.write, log_rows), ledger, order)
    return run_available(batch_writer(stream, action, checkpoint))


def per_file_ad_counts(lines: DataFrame, mode: str = FAIL) -> DataFrame:
    """``file_name, ad, clicks``: clicks per ad within each file."""
    return count_by_key(parse_clicks(lines, "line", mode, keep=("ad",)), ["file_name", "ad"], "clicks")


def queue_replay_stream(stream: DataFrame, counts: BatchTable, shown: BatchTable | None,
                        checkpoint: str, mode: str = FAIL) -> StreamingQuery:
    """Replay stored click-log files, each file a logical batch: count clicks per ad within
    each file and show the first rows of each file's counts.

    A micro-batch may hold several files when the source allows it; every result is keyed by
    file, so that only amortizes the per-batch overhead and changes no output.
    """
    action = transformed(
        lambda df: per_file_ad_counts(df, mode),
        in_order(counts.write, preview(PREVIEW_ROWS, shown, group="file_name")),
    )
    return run_available(batch_writer(stream, action, checkpoint))


def archive_stream(records: DataFrame, archive: RecordArchive, offsets_store: str, group: str,
                   checkpoint: str,
                   before_commit: Callable[[int], None] | None = None) -> StreamingQuery:
    """Archive decoded records, then commit the batch's next offsets for ``group``.

    A batch replayed after a failure between the two steps replaces its own part of the archive,
    and a query with a new checkpoint adds only what is missing, so the archive holds each record
    once. The commit log is append-only and read with ``max``, so a repeated commit is harmless.
    """

    def archive_then_commit(df: DataFrame, batch_id: int) -> None:
        df.persist()
        records = decode_records(df, keep_timestamp=True)
        archive.merge(records, stream_id(df.sparkSession, checkpoint), batch_id)
        if before_commit is not None:
            before_commit(batch_id)
        append_commits(next_positions(df, group), offsets_store)
        df.unpersist()

    return run_available(batch_writer(records, archive_then_commit, checkpoint))


def broker_word_count(spark: SparkSession, servers: str, topics: Sequence[str],
                      partials: BatchTable, checkpoint: str, seconds: int = 3) -> StreamingQuery:
    """Word counts per tick of record time over the messages of ``topics`` on a broker.

    Subscribes from the latest offsets (a restarted query resumes from its checkpoint instead) and
    commits nothing to the broker. :func:`preview_ticks` shows the first rows of each tick.
    """
    from tally.sources.topics import subscribe

    records = subscribe(spark, servers, topics)
    return tick_word_count_stream(record_text(records), "timestamp", seconds, partials,
                                  checkpoint, nonword=True)


def watermarked_window_word_count_stream(lines: DataFrame, time_col: str, delay: str,
                                         table: BatchTable, checkpoint: str, length: int = 12,
                                         slide: int = 3, nonword: bool = False,
                                         text_col: str = "value") -> StreamingQuery:
    """Sliding-window word counts kept in the state store with a watermark, in append mode.

    Each window is emitted once, when the watermark (latest event time minus ``delay``) passes
    its end, and its state is then dropped, so state stays bounded however long the stream
    runs. Rows later than the watermark are dropped; use :func:`sliding_word_count_stream` when
    every late row must still count.
    """
    words = lines.withWatermark(time_col, delay).select(
        time_col, F.explode(_tokens(text_col, nonword)).alias("word"))
    w = F.window(time_col, f"{int(length)} seconds", f"{int(slide)} seconds")
    counts = words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    return run_available(batch_writer(counts, table.write, checkpoint, "append"))
