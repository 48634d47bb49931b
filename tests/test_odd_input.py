"""Damaged, extreme and oddly named input, all made up for these tests."""

import time

import pytest
from pyspark.sql import functions as F
from tally.functions.tokenize import tokens_nonword
from tally.plans.ads import classify_lines, late_click_lines
from tally.sources.text import scan_text


def test_long_text_without_ascii_words_is_tokenized_in_linear_time(spark):
    df = spark.createDataFrame([("你" * 200_000 + "a",), ("a" + "你" * 200_000,)], "t string")
    began = time.time()
    sizes = [r[0] for r in df.select(F.size(tokens_nonword("t"))).collect()]
    assert sizes == [200_001, 1]
    assert time.time() - began < 20


def test_timestamps_beyond_the_range_stay_good_lines(spark):
    lines = [("9" * 17 + " 1 2 3 4", "x-2139999999.log"), ("9" * 18 + " 1 2 3 4", "x"),
             ("1709251200000 1 2 3 4", "x-2024030100.log"), ("1\r 1 2 3 4", "x")]
    rows = classify_lines(spark.createDataFrame(lines, "line string, file_name string"))
    assert [(r.status, r.ts is None) for r in rows.collect()] == [
        ("good", True), ("good", True), ("good", False), ("bad", True)]
    assert late_click_lines(rows.where("status = 'good'")).count() == 3


@pytest.mark.parametrize("folder", ["plain", "it's 100% é+x"])
def test_file_names_come_back_as_stored(spark, tmp_path, monkeypatch, folder):
    names = ["a b.log", "50%.log", "é+1.log", "sub/c.log"]
    (tmp_path / folder / "sub").mkdir(parents=True)
    for name in names:
        (tmp_path / folder / name).write_text("x\n")
    for path in (f"{tmp_path}/{folder}", f"{tmp_path}//{folder}/"):
        assert sorted(r.file_name for r in scan_text(spark, path).collect()) == sorted(names)
