"""Aggregates that a caller defines."""

import pytest

from tally.operators.mergeable import MergeableAggregate, partial_buffers, register_evaluation

LONGEST = MergeableAggregate(lambda: "", lambda best, words: max([best, *words], key=len),
                             lambda a, b: max(a, b, key=len))


@pytest.mark.parametrize("partitions", [1, 7])
def test_own_aggregate_merges_over_partitions(spark, partitions):
    rows = [("a", "x" * n) for n in range(50)] + [(None, "yy"), (None, None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, word string").repartition(partitions)
    register_evaluation(spark, "longest_word", LONGEST, len, "int")
    got = spark.sql("SELECT k, longest_word(buffer) AS n FROM {b} GROUP BY k",
                    b=partial_buffers(df, ["k"], "word", LONGEST)).collect()
    assert {r.k: r.n for r in got} == {"a": 49, None: 2, "empty": 0}


def test_refuses_the_name_of_a_builtin(spark):
    with pytest.raises(ValueError):
        register_evaluation(spark, "MAX", LONGEST, len, "int")
