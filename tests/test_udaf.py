"""The SQL-callable mergeable mean: exact, partition independent, NaN on no values."""

import math
import random

import pytest

from tally.operators.udaf import mean_by_sql, register_mean


def test_matches_the_exact_mean_for_any_partitioning(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice([None, rng.randint(0, 10**6)])) for _ in range(2000)]
    rows.append(("z", None))
    register_mean(spark, "test_mean")
    expected = {}
    for k, v in rows:
        if v is not None:
            expected.setdefault(k, []).append(v)
    for n in (1, 5):
        df = spark.createDataFrame(rows, "k string, v bigint").repartition(n)
        got = {r.k: r.m for r in mean_by_sql(spark, df, ["k"], "v", "test_mean", "m", "t_buffers").collect()}
        assert set(got) == {"a", "b", "c", "z"}
        assert math.isnan(got["z"])
        for k, vs in expected.items():
            assert got[k] == pytest.approx(sum(vs) / len(vs), rel=1e-12)


def test_global_mean_of_empty_input_is_nan(spark):
    register_mean(spark, "test_mean")
    df = spark.createDataFrame([], "v bigint")
    row = mean_by_sql(spark, df, [], "v", "test_mean", "m", "t_empty").collect()
    assert len(row) == 1 and math.isnan(row[0].m)


def test_refuses_to_hide_a_builtin(spark):
    with pytest.raises(ValueError):
        register_mean(spark, "avg")
    assert spark.sql("SELECT avg(x) AS a FROM VALUES (1), (3) AS t(x)").first().a == 2.0


def test_only_buffers_cross_the_shuffle(spark):
    register_mean(spark, "test_mean")
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    plan = mean_by_sql(spark, df, ["k"], "v", "test_mean", "m", "t_plan")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") > plan.index("Exchange")
