"""How strongly each province's clicks gather on few ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.clicklog import FAIL, SKIP, clean_ads, parse_clicks
from tally.operators.aggregates import count_by_key
from tally.operators.mergeable import MergeableAggregate, partial_buffers, register_evaluation
from tally.sources.tables import read_table

Buffer = tuple[int, int, int]


def _add(buffer: Buffer, clicks: list[int]) -> Buffer:
    ads, total, squares = buffer
    return ads + len(clicks), total + sum(clicks), squares + sum(c * c for c in clicks)


def _merge(left: Buffer, right: Buffer) -> Buffer:
    return left[0] + right[0], left[1] + right[1], left[2] + right[2]


#: Number of ads, their clicks and the clicks' squares, all exact.
CLICK_SHARES = MergeableAggregate(lambda: (0, 0, 0), _add, _merge)


def _concentration(buffer: Buffer) -> float | None:
    _, total, squares = buffer
    return squares / total**2 if total else None


def ad_concentration(lines: DataFrame, mode: str = FAIL) -> DataFrame:
    """Per province its ads, clicks and the sum of its ads' squared shares of the clicks.

    The sum is 1 if one ad has all clicks and 1 / ads if all have equally many. Clicks are counted
    per ad first, so what is aggregated per province is one number per ad.
    """
    spark = lines.sparkSession
    for name, evaluate, returns in (
        ("ads_in", lambda buffer: buffer[0], "bigint"),
        ("clicks_in", lambda buffer: buffer[1], "bigint"),
        ("concentration_of", _concentration, "double"),
    ):
        register_evaluation(spark, name, CLICK_SHARES, evaluate, returns)
    counts = count_by_key(clean_ads(parse_clicks(lines, "line", mode)), ["province", "ad"], "clicks")
    return spark.sql(
        """SELECT province, ads_in(buffer) AS ads, clicks_in(buffer) AS clicks,
                  concentration_of(buffer) AS concentration
           FROM {buffers} GROUP BY province""",
        buffers=partial_buffers(counts, ["province"], "clicks", CLICK_SHARES),
    )


def run_ad_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_concentration(read_table(spark, tables_dir, "ad_log").select("line"), SKIP)


# Reference SQL (DuckDB dialect), used by the tests.
AD_CONCENTRATION_SQL = """
WITH fields AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM ad_log),
counts AS (
  SELECT f[2] AS province, rtrim(f[5], chr(13)) AS ad, count(*) AS clicks
  FROM fields WHERE len(f) >= 5 GROUP BY 1, 2)
SELECT province, count(*) AS ads, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(CAST(clicks AS DOUBLE) ** 2) / sum(clicks) ** 2 AS concentration
FROM counts GROUP BY province
"""
