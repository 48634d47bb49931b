"""Click-log parsing, counting and ranking on a small made-up log."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tally.functions.clicklog import SKIP, parse_clicks
from tally.plans import ads

# Click-log lines made up for the test.
LINES = [
    "1000 p1 c1 u1 7", "1001 p1 c1 u1 7", "1002 p1 c2 u2 7", "1003 p1 c1 u3 5", "1004 p1 c2 u4 5",
    "1005 p1 c1 u5 9", "1006 p1 c1 u6 10", "1007 p2 c3 u1 5 extra",
]
EXPECTED_TOP = {("p1", "7", 3, 1), ("p1", "5", 2, 2), ("p1", "10", 1, 3), ("p2", "5", 1, 1)}


def _log(spark, lines):
    return spark.createDataFrame([(l, "f.log") for l in lines], "line string, file_name string")


def test_top_ads_breaks_ties_by_ad_as_text(spark):
    got = ads.rank_ads(ads.clicks(_log(spark, LINES))).collect()
    assert {tuple(r) for r in got} == EXPECTED_TOP


def test_short_line_fails_by_default_and_names_the_line(spark):
    df = ads.clicks(_log(spark, LINES + ["1008 p1 c1"]))
    with pytest.raises((CapturedException, PySparkException)) as err:
        df.collect()
    assert "1008 p1 c1" in str(err.value)


def test_skip_mode_drops_short_lines(spark):
    got = ads.rank_ads(ads.clicks(_log(spark, LINES + ["1008 p1 c1", "", "   "]), SKIP)).collect()
    assert {tuple(r) for r in got} == EXPECTED_TOP


def test_fields_are_text_exactly_as_split(spark):
    lines = [" 1 p c u a", "1 p c u a\r", "1\tp\tc\tu\ta", "1 p  c u a", "1 p c u a    "]
    got = [tuple(r) for r in parse_clicks(_log(spark, lines), mode=SKIP).collect()]
    # A leading space shifts the fields, a tab does not separate, a double space adds an empty
    # field, trailing spaces are cut and a carriage return stays.
    assert sorted(got) == sorted([("f.log", "1", "u"), ("f.log", "p", "a\r"),
                                  ("f.log", "p", "u"), ("f.log", "p", "a")])


def test_ingest_splits_good_and_bad_lines(spark, tmp_path):
    lines = LINES + ["- p c u a", "12 p c", "", "1709251200175 27 14 4 189"]
    folder = ads.ingest_click_log(_log(spark, lines), str(tmp_path / "ingest"))
    good = ads.ingested(spark, folder, ads.GOOD).collect()
    bad = ads.ingested(spark, folder, ads.BAD).collect()
    assert len(good) + len(bad) == len(lines)
    assert {r.line for r in bad} == {"- p c u a", "12 p c", ""}
    assert str(max(r.ts for r in good)).startswith("2024-03-01 00:00:00.175")


def test_top_ads_plan_limits_rows_before_the_shuffle(spark):
    df = ads.rank_ads(ads.clicks(_log(spark, LINES)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Python" not in plan


def test_field_count_equals_the_number_of_split_fields(spark):
    import random

    from pyspark.sql import functions as F

    from tally.functions.clicklog import click_fields, field_count

    rng = random.Random(4)
    alphabet = [" ", " ", " ", "1", "p", "\t", "\r", "é", ""]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(1000)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    bad = df.where(field_count("line") != F.size(click_fields("line"))).count()
    assert bad == 0
