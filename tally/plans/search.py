"""Search files for words and put those with the rarer words first."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import shared_dir
from tally.sources.tables import read_table

#: How fast further occurrences of a word add less to a file's score, and how much a file's length
#: counts against it: the usual settings of the BM25 ranking function.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def plain_words(text: Column | str) -> Column:
    """The runs of letters, decimal digits and underscores, with ASCII capitals lowered."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0))


def search(lines: DataFrame, words: Iterable[str]) -> DataFrame:
    """``file_name, found, score`` of the files that hold any of the words.

    ``found`` counts the different words in a file. Lines delivered twice count once. The lines are
    read once and reduced to a row per file; of these only totals reach the driver.
    """
    wanted = sorted({w.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for w in words})
    once = lines.select("file_name", "line_no", "value").distinct().select(
        "file_name", plain_words("value").alias("words"))

    def times(word: str) -> Column:
        return F.sum(F.size(F.filter("words", lambda found: found == word)))

    files = once.groupBy("file_name").agg(
        F.sum(F.size("words")).alias("length"),
        *(times(word).alias(f"times_{i}") for i, word in enumerate(wanted))).checkpoint()
    held = [F.count_if(F.col(f"times_{i}") > 0).alias(f"files_{i}") for i in range(len(wanted))]
    total = files.agg(F.count("*").alias("files"), F.avg("length").alias("length"), *held).first()
    found, score = F.lit(0).cast("bigint"), F.lit(0.0)
    for i in range(len(wanted)):
        with_word = total[f"files_{i}"]
        rarity = F.log1p(F.lit((total["files"] - with_word + 0.5) / (with_word + 0.5)))
        count = F.col(f"times_{i}")
        relative = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["length"] or 1.0)
        found = found + (count > 0).cast("bigint")
        score = score + rarity * (SATURATION + 1) * count / (count + SATURATION * relative)
    return files.select("file_name", found.alias("found"), score.alias("score")).where("found > 0")


SAMPLE_WORDS = ("ven", "tri", "gro")


def run_search_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox files that hold one of three words."""
    shared_dir(spark)  # names the checkpoint folder if the session has none yet
    return search(read_table(spark, tables_dir, "text_lines"), SAMPLE_WORDS)


# Reference SQL (DuckDB dialect), used by the tests.
SEARCH_SQL = r"""
WITH once AS (SELECT DISTINCT file_name, line_no, value FROM text_lines),
tokens AS (
  SELECT file_name, unnest(regexp_extract_all(
    translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{Nd}_]+')) AS word
  FROM once),
files AS (
  SELECT file_name, count(word) AS length
  FROM (SELECT DISTINCT file_name FROM once) LEFT JOIN tokens USING (file_name) GROUP BY file_name),
hits AS (
  SELECT file_name, word, count(*) AS tf FROM tokens WHERE word IN ('ven', 'tri', 'gro') GROUP BY ALL),
held AS (SELECT word, count(*) AS df FROM hits GROUP BY word),
total AS (SELECT count(*) AS n, avg(length) AS mean FROM files)
SELECT file_name, count(*) AS found,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS score
FROM hits JOIN held USING (word) JOIN files USING (file_name) CROSS JOIN total
GROUP BY file_name
"""
