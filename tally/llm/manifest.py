"""A manifest that proves which records a dataset holds.

Every record has a digest, its leaf. In each group, such as a language, the leaves in the order of
their key are digested in runs of eight, these digests in runs of eight again, and so on until one
is left; the groups' last digests, in the order of the groups, lead to the root in the same way. The
root alone then suffices to check any record: its proof lists the digests beside its path to the
root, and folding the record's digest with them gives the root only if the record is unchanged.

Proofs are made for blocks of leaves at once. A block first works out which nodes beside its leaves'
paths it can't derive itself and names each of them once. They are fetched in one join, the block
derives the nodes its leaves share, and every leaf's own proof is put together from these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import stored
from tally.llm.positions import in_order
from tally.session import ship_package

#: Consecutive nodes that are digested together.
RUN = 8
#: Leaves that are proved together; a block and its proofs take some tens of megabytes.
BLOCK = RUN**4

#: For every level, the digests left and right of the path, each side joined.
PROOF = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, in hexadecimal: each as its length in bytes, a colon and the
    value, nulls as ``-``, so that different records never read alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest leads to by its proof."""
    return F.aggregate(
        proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, joined: level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), "")


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def missing_nodes(positions: np.ndarray, leaves: int) -> Iterator[tuple[int, int]]:
    """(level, position) of the nodes that proofs of all leaves at ``positions`` need and that can't
    be derived from these leaves, in a tree of so many ``leaves``."""
    level, own, size = 0, np.unique(positions), leaves
    while size > 1:
        runs = np.unique(own // RUN)
        needed = (runs[:, None] * RUN + np.arange(RUN)).ravel()
        for position in np.setdiff1d(needed[needed < size], own, assume_unique=True).tolist():
            yield level, position
        level, own, size = level + 1, runs, -(-size // RUN)


def expand(positions: list[int], digests: list[str], leaves: int,
           fetched: Mapping[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf, given the nodes that :func:`missing_nodes` names."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in positions]
    nodes, path, level, size = dict(zip(positions, digests, strict=True)), positions, 0, leaves
    while size > 1:
        sides, upper = {}, {}
        for run in {position // RUN for position in nodes}:
            members = [nodes.get(p) or fetched[level, p]
                       for p in range(run * RUN, min(run * RUN + RUN, size))]
            upper[run] = _digest(members)
            for i in range(len(members)):
                if run * RUN + i in nodes:
                    sides[run * RUN + i] = "".join(members[:i]), "".join(members[i + 1:])
        for proof, position in zip(proofs, path, strict=True):
            proof.append(sides[position])
        path = [position // RUN for position in path]
        nodes, level, size = upper, level + 1, -(-size // RUN)
    return proofs


class Trees(NamedTuple):
    """One tree for each group of leaves."""

    #: The leaves with their ``tree``, ``position`` and ``digest``, the tree's number of ``leaves``
    #: and the columns that came with them.
    leaves: DataFrame
    #: ``tree, level, position, digest`` of every node, the leaves at level 0, and ``size``, the
    #: number of nodes that the tree has at this level.
    nodes: DataFrame

    def tops(self) -> DataFrame:
        """The last digest of each tree."""
        return self.nodes.filter("size = 1").select("tree", "digest")


def grow(leaves: DataFrame, group: str, key: str) -> Trees:
    """Build the trees of ``leaves``, which have a ``digest``; trees are numbered in the order of
    their groups."""
    placed = in_order(leaves, group, [key, "digest"])
    placed = stored(placed.withColumnsRenamed({"group_id": "tree", "group_rows": "leaves"}), "leaves")
    level = placed.select(
        "tree", F.lit(0).alias("level"), "position", "digest", F.col("leaves").alias("size"))
    nodes = level
    size = placed.agg(F.max("leaves")).first()[0] or 0
    while size > 1:
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))
        level = stored(
            level.filter("size > 1")
            .groupBy("tree", F.col("level") + 1, F.expr(f"position div {RUN}"),
                     F.expr(f"(size + {RUN - 1}) div {RUN}"))
            .agg(F.sha2(F.array_join(run["digest"], ""), 256))
            .toDF("tree", "level", "position", "size", "digest"),
            "nodes",
        ).select(nodes.columns)
        nodes = nodes.union(level)
        size = -(-size // RUN)
    return Trees(placed, nodes)


def prove(trees: Trees, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves``, some or all rows of the trees' leaves, each with its ``proof``."""
    wanted = trees.leaves if leaves is None else leaves
    ship_package(wanted.sparkSession)
    wanted = wanted.withColumn("block", F.expr(f"position div {BLOCK}"))

    def name_missing(key: tuple, block: pa.Table) -> pa.Table:
        names = list(missing_nodes(block["position"].to_numpy(), block["leaves"][0].as_py()))
        levels, positions = zip(*names, strict=True) if names else ((), ())
        tree, number = (value.as_py() for value in key)
        return pa.table({
            "tree": pa.array([tree] * len(names), pa.int64()),
            "block": pa.array([number] * len(names), pa.int64()),
            "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64())})

    def put_together(block: pa.Table, fetched: pa.Table) -> pa.Table:
        if not len(block):
            return block.append_column("proof", pa.array([], _PROOF_ARROW))
        found = {(row["level"], row["position"]): row["digest"] for row in fetched.to_pylist()}
        proofs = expand(block["position"].to_pylist(), block["digest"].to_pylist(),
                        block["leaves"][0].as_py(), found)
        return block.append_column("proof", pa.array(proofs, _PROOF_ARROW))

    missing = wanted.select("tree", "block", "position", "leaves").groupBy("tree", "block").applyInArrow(
        name_missing, "tree bigint, block bigint, level int, position bigint")
    fetched = missing.join(trees.nodes, ["tree", "level", "position"]).select(
        "tree", "block", "level", "position", "digest")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
    return wanted.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        put_together, f"{schema}, proof {PROOF}").drop("block")


def prove_records(records: DataFrame, key: str, group: str, leaf: Column,
                  also: Mapping[str, Column] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every record, and the columns ``also``.

    ``leaf`` is a record's digest, ``subroot`` the last digest of its group. Nulls form a group of
    their own, which comes first. Records with equal keys are ordered by their digests, repeated
    ones get a leaf each, and an empty table has no root and no rows.
    """
    also = dict(also or {})
    chosen = records.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), leaf.alias("digest"),
        F.struct(F.lit(0), *(column.alias(name) for name, column in also.items())).alias("also"))
    own = grow(chosen, "group", "key")
    tops = own.tops().select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest")
    above = grow(tops, "group", "key")
    root = above.tops().first()
    upper = prove(above).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("upper"))
    return prove(own).join(upper, "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["digest"]).alias("root"),
        F.concat("proof", "upper").alias("proof"), *(F.col("also")[name].alias(name) for name in also))
