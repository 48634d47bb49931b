"""Parsing of raw ad click-log lines: ``ts province city user ad``, separated by single spaces.

Fields are positional and kept as text exactly as split out (a trailing carriage return stays,
a leading space shifts the fields). Lines with fewer than five fields either fail the job with
a message that shows the line (the default) or are dropped (``mode="skip"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.tokenize import tokens_space

FIELDS = ("ts", "province", "city", "user", "ad")
FAIL = "fail"
SKIP = "skip"


def click_fields(line: Column | str) -> Column:
    """The line split at single spaces, trailing empty fields dropped."""
    return tokens_space(line)


def field_count(line: Column | str) -> Column:
    """Number of fields :func:`click_fields` gives, computed without splitting: one more than
    the spaces left after trailing spaces are cut, one for an empty line, none for spaces only.
    """
    line = F.col(line) if isinstance(line, str) else line
    body = F.rtrim(line)
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return F.when(line == "", F.lit(1)).when(body == "", F.lit(0)).otherwise(spaces + 1)


def parse_clicks(df: DataFrame, line_col: str = "line", mode: str = FAIL,
                 keep: tuple[str, ...] = ("province", "ad")) -> DataFrame:
    """Add the click fields named in ``keep`` to ``df``'s other columns, checking line length.

    The check counts fields without splitting and the line is split once afterwards; both are
    code generated and work the same on a stream. Unused fields are pruned by the optimizer.
    """
    if mode not in (FAIL, SKIP):
        raise ValueError(f"mode must be {FAIL!r} or {SKIP!r}, not {mode!r}")
    others = [c for c in df.columns if c != line_col]
    n = field_count(line_col)
    if mode == SKIP:
        checked = df.where(n >= len(FIELDS))
    else:
        message = F.concat(
            F.lit("click-log line has fewer than 5 space-separated fields: '"),
            F.col(line_col),
            F.lit("'"),
        )
        checked = df.where(F.when(n < len(FIELDS), F.raise_error(message)).otherwise(F.lit(True)))
    fields = checked.select(*others, click_fields(F.col(line_col)).alias("_fields"))
    return fields.select(
        *others, *[F.get(F.col("_fields"), FIELDS.index(name)).alias(name) for name in keep]
    )


def clean_ads(clicks: DataFrame) -> DataFrame:
    """``ad`` without the carriage returns that some servers leave at the end of a line."""
    return clicks.withColumn("ad", F.rtrim("ad", F.lit("\r")))


#: Field 0 of a click with a time: epoch milliseconds.
MILLISECONDS = "^[0-9]{1,18}\\z"


def timed_clicks(df: DataFrame, keep: tuple[str, ...] = ("user", "ad")) -> DataFrame:
    """``ms`` (epoch milliseconds), the click fields in ``keep`` and ``df``'s other columns.

    Lines with fewer than five fields or another field 0 are left out.
    """
    parsed = parse_clicks(df, "line", SKIP, ("ts", *keep)).where(F.col("ts").rlike(MILLISECONDS))
    return parsed.withColumn("ts", F.col("ts").cast("bigint")).withColumnRenamed("ts", "ms")
