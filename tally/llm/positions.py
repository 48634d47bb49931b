"""Places of rows within their groups, found without gathering any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.components import stored

#: ``monotonically_increasing_id`` counts the rows of a partition in the lower 33 bits.
_ROW_BITS = 33


def in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows with ``position``, counted from 0 in the order ``order`` within each ``group``,
    ``group_rows``, the size of the group, and ``group_id``, a number that rises with the groups.

    Nulls come first, and a null group is a group of its own. Rows are dealt to the partitions by
    ranges of (group, order), so a group of any size spreads over as many partitions as it needs.
    Rows that are equal in ``order`` stay as they were stored.
    """
    once = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "unordered")
    keys = [group, *order, "_row"]
    dealt = stored(
        once.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_row", _ROW_BITS)),
        "ordered",
    )
    # one row per group and range
    slices = dealt.groupBy(group, "_range").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = F.sum("n").over(whole.orderBy("_range")) - F.col("n")
    slices = slices.select(
        F.col(group).alias("_of_group"), F.col("_range").alias("_of_range"),
        (F.col("first") - earlier).alias("_start"), F.sum("n").over(whole).alias("group_rows"),
        F.min("first").over(whole).alias("group_id"))
    return dealt.join(
        slices,
        dealt[group].eqNullSafe(slices["_of_group"]) & (dealt["_range"] == slices["_of_range"]),
    ).select(*rows.columns, (F.col("_row") - F.col("_start")).alias("position"),
             "group_rows", "group_id")
