"""Proofs against trees built and walked in plain Python."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import manifest


def _digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return levels


def _proof(levels, position):
    proof = []
    for level in levels[:-1]:
        start = position // 8 * 8
        proof.append(("".join(level[start:position]), "".join(level[position + 1:start + 8])))
        position //= 8
    return proof


@pytest.mark.parametrize("size", [1, 2, 8, 9, 65, 700])
def test_expanded_proofs_of_any_leaves(size):
    levels = _levels([_digest(str(i)) for i in range(size)])
    random.seed(size)
    for count in {1, min(5, size), size // 2 or 1, size}:
        chosen = sorted(random.sample(range(size), count))
        names = list(manifest.missing_nodes(np.array(chosen), size))
        fetched = {(level, position): levels[level][position] for level, position in names}
        got = manifest.expand(chosen, [levels[0][i] for i in chosen], size, fetched)
        assert got == [_proof(levels, i) for i in chosen]
        paths = {(level, i // 8**level) for i in chosen for level in range(len(levels))}
        assert len(set(names)) == len(names) and not paths & set(names)


def _records(spark):
    rows = [(i, None if i % 7 == 0 else f"g{i % 3}", f"text {i}", "x") for i in range(300)]
    return spark.createDataFrame([*rows, (7, "alone", None, None), (8, "g0", "é", "x"), (8, "g0", "é", "x")],
                                 "id bigint, lang string, text string, position string")


def _prove(records, **also):
    leaf = manifest.record_digest(F.col("id"), F.col("text"))
    return manifest.prove_records(records, "id", "lang", leaf, also)


def test_proofs_in_many_blocks_lead_to_the_root(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 10)
    rows = _prove(_records(spark), position=F.col("position")).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    groups = {}
    for r in _records(spark).collect():
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.id, r.text)))
        groups.setdefault(r.lang, []).append((r.id, leaf))
    ordered = [groups[g] for g in sorted(groups, key=lambda g: (g is not None, g or ""))]
    trees = [_levels([leaf for _, leaf in sorted(g)]) for g in ordered]
    top = _levels([t[-1][0] for t in trees])
    expected = sorted(
        (i, leaf, t[-1][0], _proof(t, at) + _proof(top, number))
        for number, (t, group) in enumerate(zip(trees, ordered, strict=True))
        for at, (i, leaf) in enumerate(sorted(group)))
    assert sorted((r.id, r.leaf, r.subroot, [tuple(p) for p in r.proof]) for r in rows) == expected
    assert {r.folded for r in rows} == {r.root for r in rows} == {top[-1][0]}


def test_a_changed_record_does_not_lead_to_the_root(spark):
    changed = manifest.record_digest(F.col("id"), F.upper("text"))
    rows = _prove(_records(spark), now=changed).withColumn(
        "same", manifest.fold(F.col("now"), F.col("proof")) == F.col("root")).collect()
    assert [r.id for r in rows if r.same] == [7]  # its text is null


def test_values_and_nulls_never_read_alike(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "")], "a string, b string")
    assert rows.select(manifest.record_digest(F.col("a"), F.col("b"))).distinct().count() == 5


def test_odd_and_empty_tables(odd, empty):
    def prove(rows):
        leaf = manifest.record_digest(F.col("doc_id"), F.col("text"))
        return manifest.prove_records(rows, "doc_id", "digest", leaf)

    twice = prove(odd.union(odd)).withColumn("same", manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert twice.filter("same").count() == 2 * odd.count()
    assert prove(empty).count() == 0
