"""Readers and writers: text folders, text pairs, JDBC ranges, catalog tables and row stores."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tally.plans import words
from tally.sources.catalog import list_tables, save_tables
from tally.sources.text import scan_text, write_text

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_text_folder_scan_keeps_lines_and_relative_paths(spark, tmp_path):
    (tmp_path / "logs" / "edge1").mkdir(parents=True)
    (tmp_path / "logs" / "edge1" / "h00.log").write_bytes(b" 1 p c u a\r\n\n1\tp\n")
    (tmp_path / "logs" / "h01.log").write_bytes("é x\n".encode())
    got = sorted(tuple(r) for r in scan_text(spark, str(tmp_path / "logs")).collect())
    assert got == sorted([(" 1 p c u a\r", "edge1/h00.log"), ("", "edge1/h00.log"),
                          ("1\tp", "edge1/h00.log"), ("é x", "h01.log")])


def test_word_pairs_round_trip_and_new_folder_only(spark, tmp_path):
    lines = spark.createDataFrame([("a,b) a,b) x\ty",), ("(1,2)",), ("",)], "value string")
    out = str(tmp_path / "pairs")
    got = {r.word: r["count"] for r in words.word_count(spark, lines, out).collect()}
    assert got == {"a,b)": 2, "x\ty": 1, "(1,2)": 1, "": 1}
    with pytest.raises((CapturedException, PySparkException)):
        write_text(words.format_pairs(words.word_counts(lines)), out)


def test_catalog_save_and_list(spark, tmp_path):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    save_tables(spark, ns, {"Staff": spark.range(3), "people_lines": spark.range(2)}, str(tmp_path / "wh"))
    first = sorted((r.namespace, r.tableName, r.isTemporary) for r in list_tables(spark, ns).collect()
                   if not r.isTemporary)
    assert first == [(ns, "people_lines", False), (ns, "staff", False)]
    again = sorted((r.namespace, r.tableName) for r in list_tables(spark, ns).collect() if not r.isTemporary)
    assert again == [(a, b) for a, b, _ in first]


def test_word_count_from_paths(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"a b a\n\n")
    got = {r.word: r["count"] for r in words.word_count_files(spark, str(folder), str(tmp_path / "out")).collect()}
    assert got == {"a": 2, "b": 1, "": 1}
