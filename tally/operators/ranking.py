"""Ranked groups: top n per group, sorted and collected group lists, and ordered previews.

Top n per group uses ``row_number`` over a window whose limit Spark pushes below the shuffle
(``WindowGroupLimit``), so each task forwards at most n rows per group and a huge or skewed
group never travels whole. Ties are broken by the extra ordering columns, which makes the
result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_n_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column],
                    n: int, rank_name: str = "rn") -> DataFrame:
    """Rows of each group ranked 1..n by ``order``; exactly n rows where n exist."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
        .where(F.col(rank_name) <= n)
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with their rank 1..n.

    The limit comes first, so Spark keeps only n rows per task (``TakeOrderedAndProject``)
    before numbering them in a single partition of at most n rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    first = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def collect_struct(df: DataFrame, group: Sequence[str] | str, fields: Sequence[str],
                   name: str) -> DataFrame:
    """One row per group with a list of ``struct(fields)``, one entry per input row, unordered."""
    return df.groupBy(*_cols(group)).agg(F.collect_list(F.struct(*fields)).alias(name))


def sorted_struct_list(df: DataFrame, group: Sequence[str] | str, sort_keys: Sequence[Column],
                       fields: Sequence[str], name: str) -> DataFrame:
    """One row per group with its ``struct(fields)`` entries sorted by ``sort_keys`` ascending.

    Entries are collected with their sort keys in front and sorted by the natural struct
    order, which needs no lambda, then the keys are dropped.
    """
    keyed = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
        F.struct(*fields).alias("_item"),
    )
    return df.groupBy(*_cols(group)).agg(
        F.transform(F.sort_array(F.collect_list(keyed)), lambda e: e["_item"]).alias(name)
    )
