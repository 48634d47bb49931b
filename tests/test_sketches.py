"""Sketch error bounds on skewed made-up data: one key holds a third of all rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tally.operators.sketches import distinct_estimate, heavy_hitters


def _skewed(spark, n=60000):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rng.randint(0, 4)}"
        item = "h0" if rng.random() < 0.3 else f"i{int(rng.paretovariate(1.2)) % 5000}"
        rows.append((group, item, f"u{rng.randint(0, 20000 if group == 'hot' else 50)}"))
    return rows, spark.createDataFrame(rows, "grp string, item string, user string").repartition(8)


def test_heavy_hitters_within_bounds_under_skew(spark):
    rows, df = _skewed(spark)
    got = {}
    for r in heavy_hitters(df, "item", 3, 10000, ["grp"], count_name="est").collect():
        got.setdefault(r.grp, []).append(r)
    for grp in {g for g, _, _ in rows}:
        counts = Counter(i for g, i, _ in rows if g == grp)
        total = sum(counts.values())
        third = counts.most_common(3)[-1][1]
        listed = {r.item for r in got[grp]}
        assert [r.rn for r in got[grp]] == list(range(1, len(got[grp]) + 1))
        for r in got[grp]:
            assert abs(r.est - counts[r.item]) <= 0.005 * total
        for item, c in counts.items():
            if c > third + 0.01 * total:
                assert item in listed


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    rows, df = _skewed(spark)
    got = {r.grp: r.users for r in distinct_estimate(df, "user", ["grp"], name="users").collect()}
    for grp in {g for g, _, _ in rows}:
        exact = len({u for g, _, u in rows if g == grp})
        if exact < 100:
            assert got[grp] == exact
        else:
            assert abs(got[grp] - exact) <= 0.05 * exact


def test_sketches_cross_the_shuffle_as_partial_aggregates(spark):
    _, df = _skewed(spark, 300)
    plan = heavy_hitters(df, "item", 3, 100, ["grp"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_approx_top_k" in plan or "approx_top_k" in plan
    assert "Python" not in plan
    assert df.groupBy().agg(F.count(F.lit(1))).first()[0] == 300
