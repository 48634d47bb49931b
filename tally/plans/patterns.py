"""How clicks spread over time: users who come back, and hours unlike others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.clicklog import timed_clicks
from tally.operators.aggregates import count_by_key
from tally.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def user_retention(clicks: DataFrame) -> DataFrame:
    """How many users of each first day clicked on each later day, from clicks with ``user, ms``.

    Clicks are reduced to one row per user and day before anything else, also within tasks, so a
    window over a user sees a row per day however much the user clicks.
    """
    days = clicks.select("user", F.expr(f"ms DIV {DAY_MS}").alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    users = count_by_key(seen, ["first_day", "day"], "users")
    # on their first day all users of a cohort clicked
    cohort = F.max("users").over(Window.partitionBy("first_day"))
    return users.select(
        (F.col("first_day") * DAY_MS).alias("first_day_ms"),
        (F.col("day") - F.col("first_day")).alias("days_later"),
        cohort.alias("cohort"), "users", (F.col("users") / cohort).alias("retention"))


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """``province, hour, clicks`` for every province and every hour with a click anywhere."""
    counts = count_by_key(
        clicks.select("province", F.expr(f"ms DIV {HOUR_MS}").alias("hour")), ["province", "hour"], "clicks")
    # one list of hours, which the few provinces share, gives the hours without clicks
    hours = counts.agg(F.collect_set("hour").alias("hours"))
    provinces = counts.select("province").distinct().withColumn("one", F.lit(1))
    every = provinces.join(hours.withColumn("one", F.lit(1)), "one").select(
        "province", F.explode("hours").alias("hour"))
    return every.join(counts, ["province", "hour"], "left").fillna(0, ["clicks"])


def unusual_hours(clicks: DataFrame, factor: float = 4) -> DataFrame:
    """Hours whose clicks differ from the province's median at that hour of the day by more than
    ``factor`` times the median difference, or times 1 if that is less.

    Clicks have ``province, ms``. Medians are taken over hours, of which a province has one row each.
    """
    own = ["province", F.expr("hour % 24").alias("hour_of_day")]
    hourly = hourly_clicks(clicks).select("hour", "clicks", *own)
    alike = Window.partitionBy("province", "hour_of_day")
    usual = hourly.withColumn("usual", F.median("clicks").over(alike))
    spread = usual.withColumn("spread", F.median(F.abs(F.col("clicks") - F.col("usual"))).over(alike))
    return spread.where(
        F.abs(F.col("clicks") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))
    ).select("province", (F.col("hour") * HOUR_MS).alias("hour_ms"), "clicks", "usual", "spread")


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(timed_clicks(read_table(spark, tables_dir, "ad_log").select("line"), ("user",)))


def run_unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a file holds twice are one click."""
    once = read_table(spark, tables_dir, "ad_log").select("line", "file_name").dropDuplicates()
    return unusual_hours(timed_clicks(once, ("province",)))


# Reference SQL (DuckDB dialect), used by the tests.
USER_RETENTION_SQL = """
WITH fields AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM ad_log),
days AS (
  SELECT DISTINCT f[4] AS "user", CAST(f[1] AS BIGINT) // 86400000 AS day
  FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}')),
firsts AS (SELECT "user", min(day) AS first_day FROM days GROUP BY "user"),
cohorts AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day * 86400000 AS first_day_ms, day - first_day AS days_later, cohort,
       count(*) AS users, count(*) / cohort AS retention
FROM days JOIN firsts USING ("user") JOIN cohorts USING (first_day)
GROUP BY first_day, day, cohort
"""
UNUSUAL_HOURS_SQL = """
WITH once AS (SELECT DISTINCT line, file_name FROM ad_log),
fields AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM once),
counts AS (
  SELECT f[2] AS province, CAST(f[1] AS BIGINT) // 3600000 AS hour, count(*) AS clicks
  FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}') GROUP BY ALL),
every AS (
  SELECT province, hour, coalesce(clicks, 0) AS clicks
  FROM (SELECT DISTINCT province FROM counts) CROSS JOIN (SELECT DISTINCT hour FROM counts)
  LEFT JOIN counts USING (province, hour)),
usual AS (SELECT *, median(clicks) OVER (PARTITION BY province, hour % 24) AS usual FROM every),
spread AS (
  SELECT *, median(abs(clicks - usual)) OVER (PARTITION BY province, hour % 24) AS spread FROM usual)
SELECT province, hour * 3600000 AS hour_ms, clicks, usual, spread
FROM spread WHERE abs(clicks - usual) > 4 * greatest(spread, 1)
"""
