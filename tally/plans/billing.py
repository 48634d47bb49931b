"""What to bill for clicks: per campaign and advertiser, and without the clicks of robots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.clicklog import FAIL, SKIP, clean_ads, parse_clicks, timed_clicks
from tally.operators.aggregates import count_by_key
from tally.session import run_dir
from tally.sources.tables import read_table

DAY_MS = 86_400_000
#: Clicks of one user on one day beyond which the user counts as a robot on that day.
MAX_DAILY_CLICKS = 100


def clicks_per_campaign(lines: DataFrame, catalogue: DataFrame, mode: str = FAIL) -> DataFrame:
    """Clicks per campaign of an advertiser and per advertiser, told apart by ``level``.

    An ad that the catalogue lacks counts under null ids. Clicks are counted per ad before the
    join, so it takes one row per ad.
    """
    counts = count_by_key(clean_ads(parse_clicks(lines, "line", mode, ("ad",))), "ad", "clicks")
    booked = catalogue.select(F.col("ad_id").cast("string").alias("ad"), "advertiser_id", "campaign_id")
    advertiser, campaign = F.col("advertiser_id"), F.col("campaign_id")
    return (
        counts.join(booked, "ad", "left")
        .groupingSets([[advertiser, campaign], [advertiser]], advertiser, campaign)
        .agg(F.sum("clicks").alias("clicks"), F.grouping("campaign_id").alias("summed"))
        .select(
            F.when(F.col("summed") == 1, "advertiser").otherwise("campaign").alias("level"),
            "advertiser_id", "campaign_id", "clicks",
        )
    )


def billable_clicks(lines: DataFrame, folder: str, limit: int = MAX_DAILY_CLICKS) -> DataFrame:
    """Per ad all clicks, those of users blocked on the day, and the rest, which is billable.

    Lines that a file holds twice are one click. Users with more than ``limit`` clicks on a UTC day
    are blocked for that day; the block list (user, day, clicks), days counted from 1970 on, is
    written to ``folder/blocked``. ``folder`` must not exist.
    """
    spark = lines.sparkSession
    once = lines.select("line", "file_name").dropDuplicates()
    daily = clean_ads(timed_clicks(once)).select("user", F.expr(f"ms DIV {DAY_MS}").alias("day"), "ad")
    count_by_key(daily, ["user", "day", "ad"], "clicks").write.parquet(f"{folder}/daily")
    counts = spark.read.parquet(f"{folder}/daily")
    robots = counts.groupBy("user", "day").agg(F.sum("clicks").alias("clicks")).where(
        F.col("clicks") > limit)
    robots.write.parquet(f"{folder}/blocked")
    blocked = spark.read.parquet(f"{folder}/blocked").select("user", "day", F.lit(True).alias("robot"))
    return (
        counts.join(blocked, ["user", "day"], "left")
        .groupBy("ad")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(F.when(F.col("robot"), F.col("clicks")).otherwise(0)).alias("blocked"),
        )
        .withColumn("billable", F.col("clicks") - F.col("blocked"))
    )


def run_ads_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, catalogue = (read_table(spark, tables_dir, name) for name in ("ad_log", "ads"))
    return clicks_per_campaign(log.select("line"), catalogue, SKIP)


def run_billable_clicks_per_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billable_clicks(read_table(spark, tables_dir, "ad_log"), run_dir(spark, "billing"))


# Reference SQL (DuckDB dialect), used by the tests.
CLICKS_PER_CAMPAIGN_SQL = """
WITH fields AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM ad_log),
clicks AS (SELECT rtrim(f[5], chr(13)) AS ad FROM fields WHERE len(f) >= 5),
booked AS (
  SELECT advertiser_id, campaign_id
  FROM clicks LEFT JOIN ads ON CAST(ads.ad_id AS VARCHAR) = clicks.ad)
SELECT 'campaign' AS level, advertiser_id, campaign_id, count(*) AS clicks
FROM booked GROUP BY advertiser_id, campaign_id
UNION ALL
SELECT 'advertiser', advertiser_id, NULL, count(*) FROM booked GROUP BY advertiser_id
"""

BILLABLE_CLICKS_SQL = """
WITH fields AS (
  SELECT string_split(rtrim(line, ' '), ' ') AS f FROM (SELECT DISTINCT line, file_name FROM ad_log)),
clicks AS (
  SELECT f[4] AS "user", rtrim(f[5], chr(13)) AS ad, CAST(f[1] AS BIGINT) // 86400000 AS day
  FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}')),
judged AS (SELECT ad, count(*) OVER (PARTITION BY "user", day) > 100 AS robot FROM clicks)
SELECT ad, count(*) AS clicks, count(*) FILTER (WHERE robot) AS blocked,
       count(*) FILTER (WHERE NOT robot) AS billable
FROM judged GROUP BY ad
"""
