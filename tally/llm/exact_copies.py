"""Exact duplicates, found with a cuckoo filter over the digests of live texts.

Every text has a SHA-256 digest. An index keeps one entry per live digest: short fingerprints in a
cuckoo filter say whether a digest may be known, and the full digest stored in the same slot
settles it. Entries can be deleted again, and a filter that overflows grows and is refilled from
its stored digests, so no digest is ever lost or confused.

A task first merges the copies among its own rows, then the merged entries are dealt out by
digest and merged again. However many copies a text has, at most one entry per task is shuffled.

A null text counts as empty. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import ship_package
from tally.sources.tables import read_table

SLOTS = 4
MAX_MOVES = 200
#: Entries that one task merges before it hands them on; bounds its memory, not the result.
ENTRIES_AT_ONCE = 200_000


class CuckooIndex:
    """Live digests with the largest id and the number of rows that bear each.

    ``SLOTS`` fingerprints share a bucket. A digest may lie in either of two buckets; each follows
    from the other and the fingerprint, so an entry can move without being hashed again.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self.entries = 0
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.fingerprints = [0] * (buckets * SLOTS)
        self.stored: list[list | None] = [None] * (buckets * SLOTS)

    def _home(self, digest: bytes) -> tuple[int, int]:
        """Fingerprint (never 0, which marks a free slot) and first bucket of a digest."""
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:10]) & self.mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self.mask

    def _find(self, digest: bytes) -> int | None:
        """Slot of a live digest: a fingerprint that agrees is checked against the full digest."""
        fingerprint, bucket = self._home(digest)
        for place in (bucket, self._other(bucket, fingerprint)):
            for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                if self.fingerprints[slot] == fingerprint and self.stored[slot][0] == digest:
                    return slot
        return None

    def add(self, digest: bytes, largest_id: int, rows: int = 1) -> bool:
        """Count rows that bear a digest; True if the digest was new."""
        slot = self._find(digest)
        if slot is not None:
            entry = self.stored[slot]
            entry[1] = max(entry[1], largest_id)
            entry[2] += rows
            return False
        self._insert([digest, largest_id, rows])
        self.entries += 1
        return True

    def _insert(self, entry: list) -> None:
        fingerprint, bucket = self._home(entry[0])
        for move in range(MAX_MOVES):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.fingerprints[slot]:
                    self.fingerprints[slot], self.stored[slot] = fingerprint, entry
                    return
            if move:  # the entry's second bucket was full as well: one that lives there moves on
                slot = bucket * SLOTS + move % SLOTS
                fingerprint, self.fingerprints[slot] = self.fingerprints[slot], fingerprint
                entry, self.stored[slot] = self.stored[slot], entry
            bucket = self._other(bucket, fingerprint)
        known = [*self, entry]
        self._reset(2 * (self.mask + 1))
        for each in known:
            self._insert(each)

    def remove(self, digest: bytes) -> bool:
        """Forget a digest, so that its next text counts as new; False if it was not known."""
        slot = self._find(digest)
        if slot is None:
            return False
        self.fingerprints[slot], self.stored[slot] = 0, None
        self.entries -= 1
        return True

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest) is not None

    def __iter__(self) -> Iterator[list]:
        return (entry for entry in self.stored if entry is not None)


#: How the entries of an index are stored as a table.
ENTRY_SCHEMA = "digest binary, keep_id bigint, group_size bigint"
_ARROW_ENTRIES = pa.schema(
    [("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
)


def _table(entries: list[list]) -> pa.RecordBatch:
    columns = zip(*entries, strict=True) if entries else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _ARROW_ENTRIES, strict=True)],
        schema=_ARROW_ENTRIES,
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the task's entries of equal digest; one with ``group_size`` 0 deletes its digest.

    A full index is handed on but for the newest digest, whose other rows may follow if the input
    is sorted.
    """
    index, digest = CuckooIndex(), b""
    for batch in batches:
        for digest, largest_id, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows:
                index.add(digest, largest_id, rows)
            else:
                index.remove(digest)
        if index.entries > ENTRIES_AT_ONCE:
            yield _table([entry for entry in index if entry[0] != digest])
            newest = [entry for entry in index if entry[0] == digest]
            index = CuckooIndex()
            for entry in newest:
                index.add(*entry)
    yield _table(list(index))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


def _known_id(doc_id: str) -> Column:
    """Ids as whole numbers; a null id counts as smaller than all others."""
    return F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(-(2**63)))


def update_index(entries: DataFrame, forgotten: DataFrame | None = None) -> DataFrame:
    """One entry per live digest out of any number of entries, such as those of a stored index and
    those of new texts; the digests in ``forgotten`` (column ``digest``) are deleted."""
    ship_package(entries.sparkSession)
    merged = entries.select("digest", "keep_id", "group_size").mapInArrow(_merge, ENTRY_SCHEMA)
    if forgotten is not None:
        deleted = F.lit(0).cast("bigint")
        merged = merged.union(forgotten.select("digest", deleted, deleted))
    return (
        merged.repartition("digest")
        .sortWithinPartitions("digest", F.desc("group_size"))
        .mapInArrow(_merge, ENTRY_SCHEMA)
    )


def index_texts(rows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all texts in ``rows``: digest, largest id and number of rows."""
    return update_index(
        rows.select(
            _digest(text).alias("digest"),
            _known_id(doc_id).alias("keep_id"),
            F.lit(1).cast("bigint").alias("group_size"),
        )
    )


def find_copies(rows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and digest, the id that stays of its group, and the group's size.

    Only digests with copies take part in the join, which splits a digest that very many rows bear.
    """
    shared = index_texts(rows, doc_id, text).filter("group_size > 1")
    own = rows.select(_known_id(doc_id).alias("own_id"), _digest(text).alias("digest"))
    return own.join(shared, "digest", "left").select(
        "own_id",
        "digest",
        F.coalesce("keep_id", "own_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
    )


def drop_copies(rows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with their columns unchanged.

    Rows equal in both id and text count as one, of which any stays.
    """
    dropped = (
        find_copies(rows, doc_id, text)
        .filter("own_id <> keep_id")
        .select("own_id", "digest")
        .distinct()
    )
    keyed = rows.select(
        _known_id(doc_id).alias("own_id"), _digest(text).alias("digest"), F.struct("*").alias("row")
    )
    kept = keyed.join(dropped, ["own_id", "digest"], "left_anti")
    return kept.dropDuplicates(["own_id", "digest"]).select("row.*")


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    documents = read_table(spark, tables_dir, "documents")
    return find_copies(documents).select(
        F.col("own_id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("own_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
