"""Counts and one-pass metrics as built-in aggregates.

All of them are decomposable (partial aggregation before the shuffle, then a final merge), so
a hot key costs one partial row per task rather than one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
NAN = float("nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """One row per distinct key with the number of its rows. Null keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-null integers of a column, as decimal(38, 0): it cannot overflow."""
    return F.sum(_col(c).cast("decimal(38,0)"))


def sum_or_zero(c: Column | str, name: str = "sum") -> Column:
    """bigint sum of the non-null values, 0 when there is none.

    The sum is kept exact and checked, so a total beyond bigint fails the job instead of
    wrapping, whatever the session's ANSI setting.
    """
    total = F.coalesce(exact_sum(c), F.lit(0).cast("decimal(38,0)"))
    return (
        F.when(
            (total > F.lit(_LONG_MAX)) | (total < F.lit(_LONG_MIN)),
            F.raise_error(F.concat(F.lit(f"bigint overflow in sum {name}: "), total.cast("string"))),
        )
        .otherwise(total.cast("bigint"))
        .alias(name)
    )


def mean_skip_nulls(c: Column | str) -> Column:
    """Mean of the non-null values as double; NaN (not null) when there is none.

    The sum is exact before the one division, so the result does not depend on partitioning.
    """
    return F.coalesce(
        F.try_divide(exact_sum(c).cast("double"), F.count(_col(c)).cast("double")), F.lit(NAN)
    )


def stats_columns(c: Column | str) -> list[Column]:
    """``sum``, ``count`` and ``avg`` of the non-null values, all double; sum 0.0 and avg NaN
    when there is none."""
    total = F.coalesce(exact_sum(c).cast("double"), F.lit(0.0))
    n = F.count(_col(c)).cast("double")
    return [
        total.alias("sum"),
        n.alias("count"),
        F.coalesce(F.try_divide(total, n), F.lit(NAN)).alias("avg"),
    ]


def stats_map(c: Column | str) -> Column:
    """The same three statistics as one ``map<string, double>`` keyed sum, count, avg."""
    total, n, avg = stats_columns(c)
    return F.create_map(F.lit("sum"), total, F.lit("count"), n, F.lit("avg"), avg)
