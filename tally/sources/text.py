"""Text folders: one row per line, with the file each line came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_path(spark: SparkSession, folder: str) -> Column:
    """The path of each row's source file below ``folder``, as the file system names it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    # Spark reports URIs. Of their escapes, decoding would also turn a plus sign into a space.
    escaped = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    name = F.regexp_replace(F.url_decode(escaped), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(name, len(root.toUri().getPath().rstrip("/")) + 2, 2**31 - 1)


def scan_text(spark: SparkSession, folder: str, line_col: str = "value") -> DataFrame:
    """Every line of every file below ``folder`` as ``(line_col, file_name)``.

    Lines are cut at ``\\n`` only, so carriage returns, tabs and spaces stay as stored and an
    empty line is a row with ''. ``file_name`` is the path relative to ``folder``. Files are
    split across tasks by Spark's file source, so a folder of any size scans in parallel.
    """
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    return df.select(F.col("value").alias(line_col), relative_path(spark, folder).alias("file_name"))


def write_text(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one column as text part files in a new folder; fails if the folder exists."""
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(folder)
