"""Exact metrics: NaN means, checked sums and independence from partitioning."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from tally.operators.aggregates import mean_skip_nulls, stats_columns, sum_or_zero


def test_one_to_five(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    row = df.agg(sum_or_zero("v", "s"), *stats_columns("v"), mean_skip_nulls("v").alias("m")).first()
    assert (row.s, row["sum"], row["count"], row.avg, row.m) == (15, 15.0, 5.0, 3.0, 3.0)


def test_no_values_give_zero_sums_and_nan_means(spark):
    df = spark.createDataFrame([(None,)], "v bigint")
    row = df.agg(sum_or_zero("v", "s"), *stats_columns("v"), mean_skip_nulls("v").alias("m")).first()
    assert row.s == 0 and row["sum"] == 0.0 and row["count"] == 0.0
    assert math.isnan(row.avg) and math.isnan(row.m)
    empty = df.where(F.lit(False)).agg(*stats_columns("v")).first()
    assert empty["count"] == 0.0 and math.isnan(empty.avg)


def test_sum_overflow_fails(spark):
    df = spark.createDataFrame([(2**62,), (2**62,)], "v bigint")
    with pytest.raises((CapturedException, PySparkException)):
        df.agg(sum_or_zero("v", "s")).collect()


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 9), rng.choice([None, rng.randint(-10**12, 10**12)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, v bigint")
    results = []
    for n in (1, 7, 32):
        part = df.repartition(n).groupBy("k").agg(mean_skip_nulls("v").alias("m"), sum_or_zero("v", "s"))
        results.append(sorted(tuple(r) for r in part.collect()))
    assert results[0] == results[1] == results[2]


def test_metrics_over_a_generated_range(spark):
    from tally.sources.tables import range_rows
    from tally.operators.aggregates import stats_map

    df = range_rows(spark, 1, 5, 3)
    assert df.rdd.getNumPartitions() == 3
    row = df.agg(sum_or_zero("value", "s"), stats_map("value").alias("m")).first()
    assert row.s == 15 and row.m == {"sum": 15.0, "count": 5.0, "avg": 3.0}
