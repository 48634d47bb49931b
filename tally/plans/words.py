"""Word frequencies of text lines.

Tokens come from ``tally.functions.tokenize`` (space or non-word separators with the JVM's
split rules), are exploded to one row per token and counted with partial aggregation, so a
very common word (or the empty word) costs one partial row per task, never a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokenize import tokens_nonword, tokens_space
from tally.operators.aggregates import count_by_key
from tally.operators.ranking import top_n, top_n_per_group
from tally.operators.sketches import heavy_hitters
from tally.session import run_dir
from tally.sources.tables import read_table
from tally.sources.text import write_text

PAIR_LINE = r"(?s)^\((.*),(-?[0-9]+)\)$"


def words(lines: DataFrame, value_col: str = "value", nonword: bool = False,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line: ``keep`` columns and ``word``."""
    tokens = tokens_nonword(value_col) if nonword else tokens_space(value_col)
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_counts(lines: DataFrame, value_col: str = "value", nonword: bool = False) -> DataFrame:
    """``(word, count)`` over all lines."""
    return count_by_key(words(lines, value_col, nonword), "word", "count")


def positioned_tokens(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                      value_col: str = "value") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(tokens_space(value_col)).alias("pos", "token"))


def top_words(lines: DataFrame, n: int = 20, value_col: str = "value") -> DataFrame:
    """The n most frequent words, ties by word ascending (code-point order)."""
    return top_n(word_counts(lines, value_col), [F.col("count").desc(), F.col("word").asc()], n
                 ).select("rank", "word", "count")


def top_words_per_group(lines: DataFrame, group: str, n: int = 3,
                        value_col: str = "value") -> DataFrame:
    """The n most frequent words of each group, ranked 1..n, ties by word ascending."""
    counts = count_by_key(words(lines, value_col, keep=(group,)), [group, "word"], "count")
    return top_n_per_group(counts, group, [F.col("count").desc(), F.col("word").asc()], n
                           ).select(group, "rn", "word", "count")


def format_pairs(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, the word unchanged."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


def parse_pairs(text: DataFrame) -> DataFrame:
    """Inverse of :func:`format_pairs`: the word is everything up to the last comma."""
    return text.select(
        F.regexp_extract("value", PAIR_LINE, 1).alias("word"),
        F.regexp_extract("value", PAIR_LINE, 2).cast("bigint").alias("count"),
    )


def word_count(spark: SparkSession, lines: DataFrame, output: str,
               value_col: str = "value") -> DataFrame:
    """Count words, write them as ``(word,count)`` lines into the new folder ``output`` (which
    must not exist) and return the counts as read back from it."""
    write_text(format_pairs(word_counts(lines, value_col)), output)
    return parse_pairs(spark.read.option("lineSep", "\n").text(output))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``value``: from a parquet table with a ``value`` column, or from a folder
    of text files (lines cut at ``\n`` only)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.option("lineSep", "\n").text(path)


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word count from an input path to a new output folder of ``(word,count)`` lines."""
    return word_count(spark, read_lines(spark, input_path), output_path)


def word_index(lines: DataFrame) -> DataFrame:
    """For every word and file the numbers of the lines that hold it, ascending, each once.

    Words are the non-empty pieces between single spaces. Null lines have none.
    """
    pieces = F.array_distinct(F.array_remove(F.split("value", " "), ""))
    found = lines.select(F.explode(pieces).alias("word"), "file_name", "line_no")
    return found.groupBy("word", "file_name").agg(
        F.array_sort(F.collect_set("line_no")).alias("lines"))


def write_word_index(lines: DataFrame, folder: str) -> DataFrame:
    """Write the index into the new folder ``folder``, sorted by word across and within its files.

    The files' statistics then tell where a word can be, so :func:`look_up` skips all others.
    """
    index = word_index(lines)
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name") \
        .write.parquet(folder)
    return lines.sparkSession.read.schema(index.schema).parquet(folder)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The files and lines in which ``word`` stands."""
    return index.where(F.col("word") == word).select("file_name", "lines")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_files(spark, f"{tables_dir.rstrip('/')}/text_lines.parquet",
                            run_dir(spark, "word_count"))


def run_sink_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "word_pairs")
    write_text(format_pairs(word_counts(_lines(spark, tables_dir))), out)
    return spark.read.option("lineSep", "\n").text(out)


def run_word_count_nonword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_lines(spark, tables_dir), nonword=True)


def run_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir), 20)


def run_top_n_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_per_group(_lines(spark, tables_dir), "file_name", 3)


def run_explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positioned_tokens(_lines(spark, tables_dir))


def run_tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("file_name", "line_no", tokens_space("value").alias("tokens"))


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(words(_lines(spark, tables_dir)), "word", 20, 100000,
                         count_name="est_count").select("rn", "word", "est_count")


def run_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_word_index(_lines(spark, tables_dir), run_dir(spark, "word_index"))


# Reference SQL (DuckDB dialect) for the jobs above. Tokens follow the JVM split rules:
# trailing separators cut, an empty line is one empty token, separators only give none.
_TOKENS_SQL = """
WITH tokenized AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS tokens
  FROM text_lines),
tokens AS (SELECT file_name, line_no, unnest(tokens) AS word FROM tokenized),
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
"""

WORD_COUNTS_SQL = _TOKENS_SQL + "SELECT word, count FROM counts"

WORD_PAIRS_SQL = _TOKENS_SQL + "SELECT '(' || word || ',' || count || ')' AS value FROM counts"

TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""

TOP_WORDS_PER_FILE_SQL = _TOKENS_SQL + """
, per_file AS (SELECT file_name, word, count(*) AS count FROM tokens GROUP BY file_name, word)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS rn,
       word, count
FROM per_file QUALIFY rn <= 3
"""

LINE_TOKENS_SQL = _TOKENS_SQL + "SELECT file_name, line_no, tokens FROM tokenized"

POSITIONED_TOKENS_SQL = _TOKENS_SQL + """
SELECT file_name, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
       unnest(tokens) AS token
FROM tokenized
"""

NONWORD_COUNTS_SQL = """
WITH tokenized AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\\W+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(value, '\\W+$', ''), '\\W') END AS tokens
  FROM text_lines)
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tokenized) GROUP BY word
"""

WORD_INDEX_SQL = """
WITH found AS (
  SELECT DISTINCT unnest(string_split(value, ' ')) AS word, file_name, line_no FROM text_lines)
SELECT word, file_name, list(line_no ORDER BY line_no) AS lines
FROM found WHERE word <> '' GROUP BY word, file_name
"""
