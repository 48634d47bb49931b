"""Link documents whose sets of five-word shingles overlap by Jaccard similarity 0.75 or more.

All shingles have one global order, rare ones first. It is cut into vertical fragments, so that the
overlap of two sets is the sum of their overlaps in each fragment:

1. Texts with equal sets become one set. Repeated shingles are counted in a table of fixed size, in
   the slot that their hash names; the slot's count decides a shingle's place in the order.
2. The first fragment of a set is its prefix: two similar sets must share some of it, and enough of
   it. Sets that stand under the same prefix shingle are compared with a leader among them, and
   similar ones form components. This is repeated with other leaders while it links many sets.
3. Where a shingle still joins different components, all pairs across them are compared as well, so
   no link is lost, while the copies in a large group are never paired with each other.
4. Pairs whose sketches differ too much are left out: a sketch has one bit for each part of the hash
   range, which says whether the set has an odd number of shingles there, so two sketches differ in
   no more bits than the sets differ in shingles.
5. The other pairs meet fragment by fragment, each fragment counts its own part of the overlap, and
   the parts are summed per pair.

The counts only decide the order, which decides how many pairs are compared, never the result.
A null text has an empty set, which is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.components import connected_components, stored
from tally.llm.shingles import set_id, shingle_set
from tally.session import ship_package
from tally.sources.tables import read_table

#: Least similarity of linked sets, in percent.
SIMILAR = 75
FRAGMENTS = 4
#: Shingles counted together; those found once among them are not counted.
COUNTED_AT_ONCE = 4_000_000
#: Slots of the table of counts, a power of two. Every task knows the table, one byte a slot.
SLOTS = 1 << 22
#: Slots with lower counts are not told apart. Above, the order has so many levels for each doubling.
FREQUENT = 30
LEVELS_PER_DOUBLING = 4
SURVEY_SCHEMA = "doc_id bigint, n bigint, key bigint, sketch array<bigint>"
PREFIX_SCHEMA = "shingle bigint, set_id bigint, n int, place int, familiar int, frequent boolean"
#: Leaders that the sets of a group meet per turn, and the share of compared sets, as one in so many,
#: that a turn must link for another to follow.
LEADERS = 8
WORTHWHILE = 10
#: The part, as one in so many, of the shingles that two prefixes must share that is looked for.
FIRST_COMMON = 4
#: Rows of a few numbers that every task may know; beyond that they are joined by shuffling.
MAX_BROADCAST = 2_000_000
#: Bits of the sketch that every set has.
SKETCH_BITS = 1024


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` classes of hashes, whether the set has an odd number of them."""
    classes = (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(classes, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text (its id, size, set and sketch), and one per repeated shingle (with its
    count)."""
    names = ["doc_id", "n", "key", "sketch"]
    sketch_type = pa.list_(pa.int64())
    waiting: list[np.ndarray] = []

    def counts() -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(waiting), return_counts=True)
        found, times = found[times > 1], times[times > 1]
        nothing = pa.nulls(len(found), pa.int64())
        return pa.RecordBatch.from_arrays(
            [nothing, pa.array(times), pa.array(_signed(found)), pa.nulls(len(found), sketch_type)],
            names=names,
        )

    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            waiting.append(shingles)
            sizes.append(len(shingles))
            keys.append(set_id(shingles))
            sketches.append(_sketch(shingles))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(sketches, sketch_type),
            ],
            names=names,
        )
        if sum(map(len, waiting)) > COUNTED_AT_ONCE:
            yield counts()
            waiting = []
    if waiting:
        yield counts()


def prefix_size(n):
    """How many of its first shingles a set of ``n`` must be looked up by: if two sets are similar,
    the first so many of each have one in common."""
    return n - (SIMILAR * n + 99) // 100 + 1


class ShingleOrder(NamedTuple):
    """The global order of shingles: by the level of their slot's count, then by hash."""

    levels: np.ndarray
    #: The level from which shingles count as frequent.
    frequent: int
    #: The places where the fragments after the first begin.
    bounds: np.ndarray

    def levels_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.levels[(shingles % np.uint64(SLOTS)).astype(np.int64)]

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Numbers that ascend in the global order."""
        level = self.levels_of(shingles).astype(np.uint64)
        return (level << np.uint64(56)) | (shingles >> np.uint64(8))

    def fragments(self, shingles: np.ndarray) -> list[np.ndarray]:
        places = self.places(shingles)
        order = np.argsort(places)
        return np.split(shingles[order], np.searchsorted(places[order], self.bounds))


def order_shingles(slots: np.ndarray, levels: np.ndarray, total: int) -> ShingleOrder:
    """The order in which the given slots have the given levels, from 1, and all others level 0.

    ``total`` is the size of all sets together; the fragments hold about equal parts of it. Slots
    fill up as the input grows, so a frequent shingle's slot has at least twice the mean count.
    """
    table = np.zeros(SLOTS, np.uint8)
    table[slots] = levels
    typical = FREQUENT * 2.0 ** ((np.arange(256) - 0.5) / LEVELS_PER_DOUBLING)
    held = np.bincount(table, minlength=256) * typical
    held[0] = 0
    frequent = max(1, int(np.searchsorted(typical, 2 * held.sum() / SLOTS)))
    held[0] = max(total - held.sum(), 0)
    ends = np.cumsum(held)
    cuts = ends[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS
    level = np.searchsorted(ends, cuts)
    within = (cuts - (ends - held)[level]) / np.maximum(held[level], 1)
    bounds = (level.astype(np.uint64) << np.uint64(56)) + (within * 2.0**56).astype(np.uint64)
    return ShingleOrder(table, frequent, bounds)


def _global_order(survey: DataFrame) -> ShingleOrder:
    total = survey.filter("doc_id is not null").agg(F.sum("n")).first()[0] or 0
    level = 1 + F.floor(LEVELS_PER_DOUBLING * F.log2(F.col("n") / FREQUENT))
    found = (
        survey.filter("doc_id is null")
        .groupBy(F.col("key").bitwiseAND(SLOTS - 1).cast("int").alias("slot"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= FREQUENT)
        .select("slot", level.cast("short").alias("level"))
        .toArrow()
    )
    return order_shingles(found["slot"].to_numpy(), found["level"].to_numpy(), total)


def _prefixes(texts: DataFrame, order: Broadcast[ShingleOrder]) -> DataFrame:
    """(shingle, set_id, n, place, familiar, frequent): the prefix of every set, at most once per
    task, with each shingle's place in it.

    ``familiar`` says how many in a thousand of the set's shingles are frequent. Of a large group of
    near copies, the text that the others were made from has the highest value.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            made: list[tuple] = []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text)
                key = set_id(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                frequent = order.value.levels_of(shingles) >= order.value.frequent
                # equal places keep the order of their hashes
                first = np.argsort(order.value.places(shingles), kind="stable")
                first = first[: prefix_size(len(shingles))]
                familiar = 1000 * np.count_nonzero(frequent) // len(shingles)
                made.append(
                    (_signed(shingles[first]), frequent[first], key, len(shingles), familiar)
                )
            if made:
                lengths = [len(m[0]) for m in made]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([m[0] for m in made])),
                        pa.array(np.repeat(np.array([m[2] for m in made], np.int64), lengths)),
                        pa.array(np.repeat(np.array([m[3] for m in made], np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                        pa.array(np.repeat(np.array([m[4] for m in made], np.int32), lengths)),
                        pa.array(np.concatenate([m[1] for m in made])),
                    ],
                    names=["shingle", "set_id", "n", "place", "familiar", "frequent"],
                )

    return texts.select("text").mapInArrow(work, PREFIX_SCHEMA)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and set, each once, those whose shingle another set has too.

    Frequent shingles are dealt out by set, not by shingle, so all of their rows pass.
    """
    last: pa.Table | None = None  # the last row waits for the one that follows
    last_is_shared = False
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([last, rows]) if last else rows
        shingles, sets = (rows.column(c).to_numpy() for c in ("shingle", "set_id"))
        if not len(shingles):
            continue
        new = np.r_[True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])]
        rows, shingles = rows.filter(pa.array(new)), shingles[new]
        same = shingles[1:] == shingles[:-1]
        kept = np.r_[last_is_shared, same] | np.r_[same, False]
        last, last_is_shared = rows.slice(len(shingles) - 1), bool(kept[-1])
        kept |= rows.column("frequent").to_numpy()
        kept[-1] = False
        yield from rows.filter(pa.array(kept)).to_batches()
    if last and (last_is_shared or last.column("frequent")[0].as_py()):
        yield from last.to_batches()


def _least_overlap(n: Column, m: Column) -> Column:
    """How many shingles similar sets of sizes n and m have in common at least."""
    return F.ceil(SIMILAR * (n + m) / F.lit(100 + SIMILAR))


def _least_common(n: Column, m: Column) -> Column:
    """How many prefix shingles similar sets of sizes n and m have in common at least.

    Whatever else the set whose prefix ends first shares with the other lies behind its prefix.
    """
    return _least_overlap(n, m) - F.greatest(n - prefix_size_column(n), m - prefix_size_column(m))


def _sizes_fit(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= SIMILAR * F.greatest(n, m)


def prefix_size_column(n: Column) -> Column:
    return n - F.ceil(SIMILAR * n / F.lit(100)) + 1


def _sent_if_small(rows: DataFrame) -> DataFrame:
    """The rows, sent to every task of a join if they are few, so that the other side stays put."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST else rows


def _cut_sets(rows: DataFrame, order: Broadcast[ShingleOrder]) -> DataFrame:
    """(a, b, fragment, shingles): the set of each row (text, own, a, b), cut along the global order.

    ``own`` is the set that is wanted; another text under the same doc_id is passed over.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[bytes] = []
            wanted: list[int] = []
            text, key, cuts = None, None, []
            pairs = zip(*(batch.column(c).to_pylist() for c in ("text", "own")), strict=True)
            for i, (other, own) in enumerate(pairs):
                if key is None or other != text:
                    text, shingles = other, shingle_set(other)
                    key = set_id(shingles)
                    cuts = [cut.tobytes() for cut in order.value.fragments(shingles)]
                if key == own:
                    wanted.append(i)
                    parts += cuts
            rows = np.repeat(np.array(wanted, np.int64), FRAGMENTS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("a").take(pa.array(rows)),
                    batch.column("b").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(wanted))),
                    pa.array(parts, pa.binary()),
                ],
                names=["a", "b", "fragment", "shingles"],
            )

    return rows.mapInArrow(work, "a bigint, b bigint, fragment int, shingles binary")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles two fragments share, for each row (a, b, fragment, mine, other)."""
    for batch in batches:
        pairs = zip(*(batch.column(c).to_pylist() for c in ("mine", "other")), strict=True)
        common = []
        for mine, other in pairs:
            both = np.concatenate([np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64)])
            both.sort()
            common.append(int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(common, pa.int64())],
            names=["a", "b", "fragment", "common"],
        )


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b, n, m) whose sketches allow them to be similar, with a text of each
    set (a_doc, b_doc)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    known = sets.select("set_id", "doc_id", "sketch").join(
        _sent_if_small(wanted), "set_id", "left_semi"
    )
    differing = F.aggregate(
        F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, bits: total + bits,
    )
    n, m = F.col("n"), F.col("m")
    return (
        pairs.join(known.toDF("a", "a_doc", "a_sketch"), "a")
        .join(known.toDF("b", "b_doc", "b_sketch"), "b")
        .filter(differing <= n + m - 2 * _least_overlap(n, m))
        .select("a", "b", "n", "m", "a_doc", "b_doc")
    )


def _similar(
    pairs: DataFrame, texts: DataFrame, sets: DataFrame, order: Broadcast[ShingleOrder]
) -> DataFrame:
    """Those of the pairs (a, b, n, m) of sets whose whole overlap makes them similar."""
    pairs = stored(_likely(pairs, sets), "likely-pairs")
    mine = pairs.select(F.col("a_doc").alias("doc_id"), F.col("a").alias("own"), "a", "b")
    other = pairs.select(
        F.col("b_doc").alias("doc_id"), F.col("b").alias("own"), F.lit(0).cast("bigint").alias("a"),
        "b",
    ).distinct()
    left, right = (
        _cut_sets(
            texts.join(_sent_if_small(wanted), "doc_id").select("text", "own", "a", "b"), order
        )
        for wanted in (mine, other)
    )
    # the largest count per fragment: a row that stands twice in the input counts once
    part = [F.max(F.when(F.col("fragment") == i, F.col("common"))) for i in range(FRAGMENTS)]
    overlaps = (
        left.withColumnRenamed("shingles", "mine")
        .join(
            right.select("b", "fragment", F.col("shingles").alias("other")),
            ["b", "fragment"],
        )
        .select("a", "b", "fragment", "mine", "other")
        .mapInArrow(_overlaps, "a bigint, b bigint, fragment int, common bigint")
        .groupBy("a", "b")
        .agg(sum(part[1:], part[0]).alias("common"))
    )
    return (
        pairs.join(overlaps, ["a", "b"])
        .filter(100 * F.col("common") >= SIMILAR * (F.col("n") + F.col("m") - F.col("common")))
        .select("a", "b")
    )


def _placed(shingles: DataFrame, components: DataFrame) -> DataFrame:
    """The shingles with the component of each set, which is the set itself if it has no links."""
    known = _sent_if_small(components.withColumnRenamed("node", "set_id"))
    return shingles.join(known, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )


def _still_open(placed: DataFrame) -> DataFrame:
    """The rows of the shingles whose sets lie in different components."""
    mixed = (
        placed.groupBy("shingle")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"))
        .filter("first < last")
    )
    return placed.join(mixed.select("shingle"), "shingle")


def _to_leaders(shingles: DataFrame, turn: int) -> DataFrame:
    """Each set with the one that it has most in common with, among the leaders of its shingles.

    The first leader of a shingle is its most familiar set. Later ones are drawn by hash, up to
    ``LEADERS`` a turn in a large group, with better chances for familiar sets.
    """
    chance = F.pmod(F.xxhash64("set_id", F.pmod("shingle", F.lit(LEADERS)), F.lit(turn)), F.lit(1000))
    weight = F.col("familiar") * (chance if turn else 1)
    leaders = shingles.groupBy("shingle").agg(
        F.max(F.struct(weight.alias("weight"), "set_id", "n", "component")).alias("leader")
    )
    pairs = shingles.join(leaders, "shingle").filter("component <> leader.component")
    n, m = F.col("n"), F.col("m")
    return (
        pairs.groupBy(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b"))
        .agg(F.first("n").alias("n"), F.first("leader.n").alias("m"), F.count("*").alias("common"))
        .filter(_sizes_fit(n, m) & (F.col("common") >= _least_common(n, m)))
        .groupBy("a")
        .agg(F.max_by(F.struct("b", "n", "m"), F.struct("common", "b")).alias("best"))
        .select("a", "best.*")
    )


def _across(shingles: DataFrame) -> DataFrame:
    """All pairs of sets of different components whose prefixes can have enough in common.

    Of the ``least`` shingles that two prefixes must share, the first few have room for all the
    others behind them, so only shingles with that much room are joined, and so few must be found.
    """
    one, other = shingles.alias("one"), shingles.alias("other")
    n, m = F.col("one.n"), F.col("other.n")
    room = F.least(
        prefix_size_column(n) - F.col("one.place"), prefix_size_column(m) - F.col("other.place")
    )
    least = _least_common(n, m)
    few = F.ceil(least / F.lit(FIRST_COMMON))
    return (
        one.join(
            other,
            (F.col("one.shingle") == F.col("other.shingle"))
            & (F.col("one.component") < F.col("other.component"))
            & _sizes_fit(n, m)
            & (room > least - few),
        )
        .groupBy(F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b"))
        .agg(F.first(n).alias("n"), F.first(m).alias("m"), F.max(few).alias("few"),
             F.count("*").alias("common"))
        .filter("common >= few")
        .select("a", "b", "n", "m")
    )


def link_similar(rows: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of rows with the columns doc_id and text.

    ``component_id`` is the smallest doc_id that similarity links lead to. Rows that repeat a
    doc_id are treated as texts of their own; a null doc_id is passed over.
    """
    spark = rows.sparkSession
    ship_package(spark)
    texts = rows.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null")
    survey = stored(texts.mapInArrow(_survey, SURVEY_SCHEMA), "survey")
    documents = survey.filter("doc_id is not null").withColumnRenamed("key", "set_id")
    sets = stored(
        documents.filter("n > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        ),
        "sets",
    )

    order = spark.sparkContext.broadcast(_global_order(survey))
    dealt = F.when(F.col("frequent"), F.col("set_id")).otherwise(F.col("shingle"))
    shared = stored(
        _prefixes(texts, order)
        .repartition(dealt)
        .sortWithinPartitions("shingle", "set_id")
        .mapInArrow(_shared, PREFIX_SCHEMA)
        .drop("frequent"),
        "shared-shingles",
    )
    links, placed = None, shared.withColumn("component", F.col("set_id"))
    for turn in count():
        pairs = stored(_to_leaders(placed, turn), "pairs")
        found = stored(_similar(pairs, texts, sets, order), "links")
        links = found if links is None else links.union(found)
        placed = _placed(shared, connected_components(links))
        if found.count() * WORTHWHILE <= pairs.count():
            break
    rest = stored(_across(stored(_still_open(placed), "open-shingles")), "pairs")
    components = connected_components(links.union(_similar(rest, texts, sets, order)))

    linked = sets.drop("sketch").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    smallest = linked.filter("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("smallest")
    )
    classes = (
        linked.join(smallest, "component", "left")
        .select("set_id", F.coalesce("smallest", "doc_id").alias("component_id"), "copies",
                "component")
        .filter("copies > 1 or component is not null")
        .select("set_id", "component_id")
    )
    return documents.join(classes, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def keep_one_per_component(rows: DataFrame) -> DataFrame:
    """The rows with the smallest doc_id of their component, with their columns unchanged.

    Rows without a doc_id stay.
    """
    linked = link_similar(rows).filter("doc_id <> component_id").select("doc_id").distinct()
    return rows.join(linked, "doc_id", "left_anti").select(*rows.columns)


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its component."""
    return link_similar(read_table(spark, tables_dir, "documents"))
