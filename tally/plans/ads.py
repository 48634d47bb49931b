"""Ad click-log analytics: clicks per province and ad, top ads per province, ingest.

Raw lines are ``ts province city user ad``. Counting comes first (partial and final hash
aggregation on ``(province, ad)``), and ranking works on the counts, so the only rows that
cross the second shuffle are at most n per province and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.clicklog import (
    FAIL, MILLISECONDS, SKIP, click_fields, field_count, parse_clicks,
)
from tally.operators.aggregates import count_by_key
from tally.operators.ranking import collect_struct, sorted_struct_list, top_n, top_n_per_group
from tally.operators.sketches import distinct_estimate, heavy_hitters
from tally.session import run_dir
from tally.sources.tables import read_table, table_path
from tally.sources.text import scan_text

TOP_ADS = 3


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Click-log lines as ``(line, file_name)`` from a parquet table or a folder of text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line", "file_name")
    return scan_text(spark, path, line_col="line")


def clicks(lines: DataFrame, mode: str = FAIL) -> DataFrame:
    """Clicks per (province, ad); repeated lines and repeat clicks by one user all count."""
    return count_by_key(parse_clicks(lines, "line", mode).select("province", "ad"),
                        ["province", "ad"], "clicks")


def rank_ads(counts: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Top n ads per province: clicks descending, ties by ad ascending as a string."""
    return top_n_per_group(
        counts, "province", [F.col("clicks").desc(), F.col("ad").asc()], n
    ).select("province", "ad", "clicks", "rn")


def top_ads_by_province(spark: SparkSession, log_path: str, n: int = TOP_ADS,
                        mode: str = FAIL) -> DataFrame:
    """The n most-clicked ads in each province of the click log at ``log_path``."""
    return rank_ads(clicks(read_click_log(spark, log_path), mode), n)


def nest_ranked(ranked: DataFrame) -> DataFrame:
    """One row per province with its ranked ``(ad, clicks)`` entries in rank order."""
    return sorted_struct_list(ranked, "province", [F.col("rn")], ["ad", "clicks"], "top_ads")


def sort_ads(counts: DataFrame) -> DataFrame:
    """One row per province with all its ``(ad, clicks)`` entries, most clicked first."""
    return sorted_struct_list(counts, "province", [-F.col("clicks"), F.col("ad")],
                              ["ad", "clicks"], "ads")


def rekey(counts: DataFrame) -> DataFrame:
    """``((province, ad), clicks)`` reshaped to ``(province, (ad, clicks))``."""
    return counts.select("province", F.struct("ad", "clicks").alias("entry"))


def clicks_per_province_sql(parsed: DataFrame, view: str = "clicks") -> DataFrame:
    """Clicks per province through SQL over a named view of parsed click rows."""
    parsed.createOrReplaceTempView(view)
    return parsed.sparkSession.sql(
        f"SELECT province, count(*) AS clicks FROM `{view}` GROUP BY province"
    )


def top_pairs(counts: DataFrame, n: int = 20) -> DataFrame:
    """First n (province, ad) pairs by clicks descending, then province and ad ascending."""
    return top_n(
        counts, [F.col("clicks").desc(), F.col("province").asc(), F.col("ad").asc()], n
    ).select("rank", "province", "ad", "clicks")


GOOD = "good"
BAD = "bad"


#: The last millisecond that a timestamp, which counts microseconds, can hold.
MAX_MILLIS = (2**63 - 1) // 1000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with a status: good lines typed, bad lines kept whole with a reason.

    A line is good when it has at least five fields and field 0 is 1 to 18 ASCII digits
    (epoch milliseconds). Milliseconds beyond the range of a timestamp give a null ``ts``.
    """
    # Split once in its own projection: inside the conditional columns below the split would
    # not be shared and would run once per field.
    split = lines.select("line", "file_name", click_fields(F.col("line")).alias("_f"),
                        field_count("line").alias("_n"))
    f = F.col("_f")
    ts_text = F.get(f, 0)
    reason = F.when(F.col("_n") < 5, F.lit("fewer than 5 fields")).when(
        ~ts_text.rlike(MILLISECONDS), F.lit("timestamp is not 1 to 18 digits"))
    staged = split.withColumn("reason", reason)
    good = F.col("reason").isNull()
    millis = F.when(good, ts_text).cast("bigint")
    return staged.select(
        F.timestamp_millis(F.when(good & (millis <= MAX_MILLIS), millis)).alias("ts"),
        *[F.when(good, F.get(f, i)).alias(name) for i, name in
          [(1, "province"), (2, "city"), (3, "user"), (4, "ad")]],
        "file_name",
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        F.when(good, F.lit(GOOD)).otherwise(F.lit(BAD)).alias("status"),
    )


def ingest_click_log(lines: DataFrame, folder: str) -> str:
    """Write good lines as a typed table and bad lines to quarantine, in one pass.

    Both land in one parquet table partitioned by status, so the input is scanned once; the
    sides are read back with :func:`ingested`. Reruns replace the folder.
    """
    classify_lines(lines).write.mode("overwrite").partitionBy("status").parquet(folder)
    return folder


def ingested(spark: SparkSession, folder: str, status: str = GOOD) -> DataFrame:
    """The good (typed) or bad (quarantined) lines of an ingest folder."""
    columns = GOOD_COLUMNS if status == GOOD else BAD_COLUMNS
    return spark.read.parquet(folder).where(F.col("status") == status).select(*columns)


GOOD_COLUMNS = ["ts", "province", "city", "user", "ad", "file_name"]
BAD_COLUMNS = ["file_name", "line", "reason"]


FILE_HOUR = r"-([0-9]{10})\.log\z"


def typed_clicks(lines: DataFrame) -> DataFrame:
    """The good lines of :func:`classify_lines`, typed (without writing them anywhere)."""
    return classify_lines(lines).where(F.col("status") == GOOD).select(*GOOD_COLUMNS)


def hourly_clicks(clicks_df: DataFrame) -> DataFrame:
    """Clicks per province and hour of their own timestamp (UTC hours), late lines included."""
    # Hours are cut on epoch seconds, so they are UTC hours whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return count_by_key(clicks_df.select("province", hour.alias("hour")),
                        ["province", "hour"], "clicks")


def late_click_lines(clicks_df: DataFrame) -> DataFrame:
    """Per log file: its hour (from a name ending ``-YYYYMMDDHH.log``, else null), its typed
    lines, the lines stamped before that hour, and the largest such lag in milliseconds."""
    hour_text = F.regexp_extract("file_name", FILE_HOUR, 1)
    file_hour = F.when(hour_text != "",
                       F.try_to_timestamp(F.concat(hour_text, F.lit("Z")), F.lit("yyyyMMddHHX")))
    lag_ms = (F.unix_millis(F.col("file_hour")) - F.unix_millis("ts"))
    late = F.col("ts") < F.col("file_hour")
    return clicks_df.select("file_name", "ts", file_hour.alias("file_hour")).groupBy(
        "file_name", "file_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.max(F.when(late, lag_ms)).alias("max_late_ms"),
    )


# Jobs over a folder of tables. The click log there is a parquet table of raw lines, and
# short lines are skipped, as a backfill over dirty history needs.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_log")


def run_parse_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_clicks(_log(spark, tables_dir), "line", SKIP).select("province", "ad")


def run_count_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks(_log(spark, tables_dir), SKIP)


def run_collect_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect_struct(clicks(_log(spark, tables_dir), SKIP), "province", ["ad", "clicks"], "ads")


def run_sort_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_ads(clicks(_log(spark, tables_dir), SKIP))


def run_top_ads_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ads_by_province(spark, table_path(tables_dir, "ad_log"), TOP_ADS, SKIP)


def run_top_ads_by_province_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nest_ranked(run_top_ads_by_province(spark, tables_dir))


def run_rekey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rekey(clicks(_log(spark, tables_dir), SKIP))


def run_sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_clicks(_log(spark, tables_dir), "line", SKIP)
    result = clicks_per_province_sql(parsed, "click_rows")
    spark.catalog.dropTempView("click_rows")  # the analyzed query keeps what it needs
    return result


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pairs(clicks(_log(spark, tables_dir), SKIP), 20)


def run_click_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = ingest_click_log(_log(spark, tables_dir), run_dir(spark, "click_log"))
    return ingested(spark, folder, GOOD)


def run_click_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the ingest sets aside: file, line and reason."""
    folder = ingest_click_log(_log(spark, tables_dir), run_dir(spark, "click_log"))
    return ingested(spark, folder, BAD)


def run_clicks_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_clicks(typed_clicks(_log(spark, tables_dir)))


def run_late_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_click_lines(typed_clicks(_log(spark, tables_dir)))


def run_approx_distinct_users_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_clicks(_log(spark, tables_dir), "line", SKIP, keep=("province", "user"))
    return distinct_estimate(parsed, "user", ["province"], lg_k=14, name="users")


def run_approx_top_ads_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_clicks(_log(spark, tables_dir), "line", SKIP)
    return heavy_hitters(parsed, "ad", TOP_ADS, 10000, ["province"],
                         item_name="ad", count_name="est_clicks").select(
        "province", "rn", "ad", "est_clicks")


# Reference SQL (DuckDB dialect, the tables as views under their own names) stating what the
# jobs above return, used by the tests. Fields follow the JVM split rules: trailing spaces cut,
# an empty line is one empty field, and a line of spaces has none.
_KEPT_CLICKS_SQL = """
WITH split_lines AS (
  SELECT line, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM ad_log),
kept AS (
  SELECT f[1] AS ts, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad, file_name, line
  FROM split_lines WHERE len(f) >= 5),
counts AS (SELECT province, ad, count(*) AS clicks FROM kept GROUP BY province, ad)
"""

PARSED_CLICKS_SQL = _KEPT_CLICKS_SQL + "SELECT province, ad FROM kept"

CLICKS_PER_PROVINCE_AD_SQL = _KEPT_CLICKS_SQL + "SELECT province, ad, clicks FROM counts"

CLICKS_PER_PROVINCE_SQL = _KEPT_CLICKS_SQL + (
    "SELECT province, count(*) AS clicks FROM kept GROUP BY province"
)

TOP_ADS_BY_PROVINCE_SQL = _KEPT_CLICKS_SQL + """
SELECT province, ad, clicks,
       row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad) AS rn
FROM counts QUALIFY rn <= 3
"""

TOP_ADS_NESTED_SQL = _KEPT_CLICKS_SQL + """
, ranked AS (
  SELECT province, ad, clicks,
         row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad) AS rn
  FROM counts QUALIFY rn <= 3)
SELECT province, list({'ad': ad, 'clicks': clicks} ORDER BY rn) AS top_ads
FROM ranked GROUP BY province
"""

SORTED_ADS_SQL = _KEPT_CLICKS_SQL + """
SELECT province, list({'ad': ad, 'clicks': clicks} ORDER BY clicks DESC, ad) AS ads
FROM counts GROUP BY province
"""

REKEYED_CLICKS_SQL = _KEPT_CLICKS_SQL + (
    "SELECT province, {'ad': ad, 'clicks': clicks} AS entry FROM counts"
)

TOP_PAIRS_SQL = _KEPT_CLICKS_SQL + """
SELECT row_number() OVER (ORDER BY clicks DESC, province, ad) AS rank, province, ad, clicks
FROM counts ORDER BY clicks DESC, province, ad LIMIT 20
"""

INGESTED_CLICKS_SQL = """
WITH split_lines AS (
  SELECT line, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM ad_log)
SELECT make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS ts, f[2] AS province, f[3] AS city,
       f[4] AS "user", f[5] AS ad, file_name
FROM split_lines WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}')
"""

QUARANTINED_CLICKS_SQL = """
WITH split_lines AS (
  SELECT line, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM ad_log)
SELECT file_name, line,
       CASE WHEN len(f) < 5 THEN 'fewer than 5 fields'
            ELSE 'timestamp is not 1 to 18 digits' END AS reason
FROM split_lines WHERE len(f) < 5 OR NOT regexp_full_match(f[1], '[0-9]{1,18}')
"""

_TYPED_CLICKS_SQL = """
WITH split_lines AS (
  SELECT line, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM ad_log),
typed AS (
  SELECT make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS ts, f[2] AS province, file_name
  FROM split_lines WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}'))
"""

HOURLY_CLICKS_SQL = _TYPED_CLICKS_SQL + """
SELECT province, date_trunc('hour', ts) AS hour, count(*) AS clicks FROM typed GROUP BY 1, 2
"""

LATE_CLICK_LINES_SQL = _TYPED_CLICKS_SQL + """
, hours AS (
  SELECT file_name, ts,
         CASE WHEN regexp_extract(file_name, '-([0-9]{10})\\.log$', 1) <> ''
              THEN strptime(regexp_extract(file_name, '-([0-9]{10})\\.log$', 1), '%Y%m%d%H') END AS file_hour
  FROM typed)
SELECT file_name, file_hour, count(*) AS lines, count(*) FILTER (WHERE ts < file_hour) AS late_lines,
       max(epoch_ms(file_hour) - epoch_ms(ts)) FILTER (WHERE ts < file_hour) AS max_late_ms
FROM hours GROUP BY 1, 2
"""
