"""Bounded-memory approximate aggregates: heavy hitters and distinct counts.

Both are mergeable sketches evaluated as ordinary aggregates, so each task builds a partial
sketch of fixed size and only sketches cross the shuffle, whatever the data volume or skew.

* ``approx_top_k`` keeps a frequent-items sketch of at most ``max_tracked`` items; its count
  estimates are off by at most about ``3.5 / max_tracked`` of the group's rows.
* ``hll_sketch_agg`` is a HyperLogLog sketch; below a few hundred distinct values it keeps the
  hashed values themselves and is exact in practice, above that its relative standard error is
  about ``1.04 / sqrt(2 ** lg_k)`` (0.8% for ``lg_k = 14``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, item: str, k: int, max_tracked: int,
                  group: Sequence[str] = (), rank_name: str = "rn",
                  item_name: str | None = None, count_name: str = "est_count") -> DataFrame:
    """Up to k most frequent values of ``item`` per group, ranked by estimated count."""
    item_name = item_name or item
    top = df.groupBy(*group).agg(
        F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(max_tracked)})").alias("_top")
    )
    return top.select(
        *group, F.posexplode("_top").alias("_pos", "_e")
    ).select(
        *group,
        (F.col("_pos") + 1).cast("bigint").alias(rank_name),
        F.col("_e.item").cast("string").alias(item_name),
        F.col("_e.count").cast("bigint").alias(count_name),
    )


def distinct_estimate(df: DataFrame, item: str, group: Sequence[str] = (),
                      lg_k: int = 14, name: str = "distinct") -> DataFrame:
    """Estimated number of distinct non-null values of ``item`` per group."""
    return df.groupBy(*group).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_k))).cast("bigint").alias(name)
    )
