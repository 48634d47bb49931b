"""Pack documents into training sequences of fixed length with as little padding as possible.

Documents are tokenised and closed with a separator. A longer one is cut into full sequences; what
is left over, at its start, is packed with other pieces by minimum bin slack: of the lengths still
available, a subset-sum table held in the bits of one integer finds the fullest combination that
fits, and that combination is taken out, as often as its lengths allow, before the next is sought.

Only how many pieces have each length matters for that, so the plan is made from at most one number
per length, however large the corpus. Pieces of one length are then numbered, in many groups at
once, and their numbers place them in the planned sequences.

A null text counts as empty: it is the separator alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tally.session import run_dir
from tally.sources.tables import read_table

SEQUENCE_LENGTH = 1024
SEPARATOR = 2

#: Groups in which the pieces of one length are numbered, per million pieces.
GROUPS_PER_MILLION = 16


@lru_cache(maxsize=1)
def _encoding(folder: str | None) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(folder), special_tokens={}
    )


def token_ids(text: str | None, folder: str | None = None) -> np.ndarray:
    """Ids of a text and the separator, as little-endian unsigned 32-bit numbers."""
    ids = _encoding(folder).encode_ordinary(text) if text else []
    return np.array([*ids, SEPARATOR], dtype="<u4")


def cut_documents(
    rows: DataFrame, length: int = SEQUENCE_LENGTH, folder: str | None = None
) -> DataFrame:
    """Pieces of at most ``length`` tokens, with their ids, of rows with the columns doc_id and text."""

    def work(doc_ids: list, texts: list[str | None]) -> dict:
        names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
        made: dict[str, list] = {name: [] for name in names}
        for doc_id, text in zip(doc_ids, texts, strict=True):
            own = token_ids(text, folder)
            stops = range(len(own) % length or length, len(own) + 1, length)
            start = 0
            for piece, stop in enumerate(stops):
                part = own[start:stop]
                values = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                          part.view("<i4"))
                for name, value in zip(names, values, strict=True):
                    made[name].append(value)
                start = stop
        return made

    return map_columns(
        rows.select("doc_id", "text"),
        work,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>",
    )


class Slot(NamedTuple):
    """Where the pieces number ``first`` to ``last`` (exclusive) of one length go: one into each
    sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int


def fullest(lengths: Mapping[int, int], capacity: int) -> list[int]:
    """The available lengths, largest first, whose sum comes closest to ``capacity`` from below.

    Bit s of a table tells whether some of the lengths so far add up to s. Counts are split into
    powers of two, so a length available thousands of times costs a few steps.
    """
    steps: list[tuple[int, int, int]] = []
    sums, within = 1, (1 << capacity + 1) - 1
    for length in sorted(lengths, reverse=True):
        left, times = min(lengths[length], capacity // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & within
            left, times = left - times, 2 * times
        if sums >> capacity & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen[::-1]


def plan(counts: Mapping[int, int], capacity: int = SEQUENCE_LENGTH) -> Iterator[Slot]:
    """Places for all pieces, given how many there are of each length from 1 to ``capacity``.

    The largest piece left opens each sequence and the fullest combination of the others joins it.
    Taking a combination as often as possible uses up one of its lengths, so there are at most
    ``capacity`` different ones.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    sequence = 0
    while left:
        largest = max(left)
        others = {n: c - (n == largest) for n, c in left.items() if n <= capacity - largest}
        chosen = [largest, *fullest({n: c for n, c in others.items() if c}, capacity - largest)]
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for length in chosen:
            yield Slot(length, used[length], used[length] + times, sequence, offset)
            used[length] += times
            left[length] -= times
            offset += length
        left = {n: c for n, c in left.items() if c}
        sequence += times


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have the columns doc_id, piece and length.

    ``pieces`` is read three times and must give the same rows each time, as a stored table does.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    groups = 1 + total * GROUPS_PER_MILLION // 1_000_000
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    # at most ``capacity`` lengths in each group of about a million pieces / GROUPS_PER_MILLION
    sizes = pieces.groupBy("length", group).count()
    before = Window.partitionBy("length").orderBy("group")
    starts = sizes.withColumn("base", F.sum("count").over(before) - F.col("count"))
    counts = {row["length"]: row["n"] for row in
              sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        list(plan(counts, capacity)),
        "length bigint, first bigint, last bigint, sequence bigint, offset bigint",
    )
    numbered = (
        pieces.withColumn("group", group)
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")),
        )
        .join(starts.select("length", "group", "base"), ["length", "group"])
        .withColumn("number", F.col("number") - 1 + F.col("base"))
    )
    return numbered.join(
        F.broadcast(slots),
        (numbered["length"] == slots["length"])
        & (numbered["number"] >= slots["first"])
        & (numbered["number"] < slots["last"]),
    ).select(
        *(numbered[name] for name in pieces.columns),
        (slots["sequence"] + numbered["number"] - slots["first"]).alias("sequence_id"),
        slots["offset"],
    )


def pack_documents(rows: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut the documents in ``rows`` into pieces and place each in a sequence.

    A sequence is made of the ``ids`` of its pieces in the order of their ``offset``.
    """
    path = run_dir(rows.sparkSession, "pieces")
    cut_documents(rows, capacity).write.parquet(path)
    return pack(rows.sparkSession.read.parquet(path), capacity)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents")).drop("ids")
