"""Delivery quality of the text inbox: lines sent out of order within their file.

A line is late when it was sent before the line that precedes it in its file. Each line is
paired with its predecessor by an equi-join on ``(file_name, line_no)``, so no file, however
large, has to be sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import read_table


def late_lines(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, late lines, and the largest lateness in microseconds (null
    when no line is late). A line delivered more than once counts with its earliest time."""
    rows = lines.groupBy("file_name", "line_no").agg(F.min("sent_at").alias("sent_at"))
    previous = rows.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("sent_at").alias("prev_sent")
    )
    paired = rows.join(previous, ["file_name", "line_no"], "left")
    late_by = F.unix_micros("prev_sent") - F.unix_micros("sent_at")
    is_late = F.col("sent_at") < F.col("prev_sent")
    return paired.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_late, F.lit(1))).alias("late_lines"),
        F.max(F.when(is_late, late_by)).alias("max_late_us"),
    )


def run_late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(read_table(spark, tables_dir, "text_lines"))


# Reference SQL (DuckDB dialect) for late_lines.
LATE_LINES_SQL = """
WITH r AS (SELECT file_name, line_no, min(sent_at) AS sent_at FROM text_lines GROUP BY ALL),
j AS (SELECT a.file_name, a.sent_at, b.sent_at AS prev_sent
      FROM r a LEFT JOIN r b ON a.file_name = b.file_name AND b.line_no = a.line_no - 1)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE sent_at < prev_sent) AS late_lines,
       max(epoch_us(prev_sent) - epoch_us(sent_at)) FILTER (WHERE sent_at < prev_sent) AS max_late_us
FROM j GROUP BY file_name
"""
