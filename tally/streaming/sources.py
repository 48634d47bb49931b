"""Streaming sources over folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.sources.text import relative_path


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Rows of the files that appear in ``folder``, oldest file first.

    ``files_per_batch`` caps how many new files one micro-batch takes (one stored file per
    batch with 1); without it a batch takes every file that has arrived.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files that appear in ``folder``: ``value`` and ``file_name`` (relative
    to the folder). Lines are cut at ``\\n`` only, so other white space stays as stored."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder).select("value", relative_path(spark, folder).alias("file_name"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP text server as ``value``.

    A single receiver on the driver reads the socket and nothing is replayable, so this suits
    development only; production streams should read a folder (:func:`line_stream`) or a broker.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


# ISO-8601 with microseconds and offset, as JSON lines carry event times.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_line_stream(spark: SparkSession, folder: str, schema: StructType | str,
                     files_per_batch: int | None = None,
                     timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> DataFrame:
    """Rows of the JSON-lines text files that appear in ``folder``, typed by ``schema``.

    Text files that must carry more than the line itself (such as the time each line was sent)
    hold one JSON object per line; escapes keep tabs, carriage returns and any Unicode exact.
    """
    reader = spark.readStream.schema(schema).option("timestampFormat", timestamp_format) \
        .option("mode", "FAILFAST")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.json(folder)
