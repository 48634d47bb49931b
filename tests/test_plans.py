"""Physical plans: pruned scans, partial aggregation, pushed-down limits, no Python in hot paths."""

from tally.plans import ads, words
from tests.support import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ads_reads_one_column_and_limits_before_the_shuffle(spark):
    plan = _plan(ads.run_top_ads_by_province(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
    assert "WindowGroupLimit" in plan and "partial_count" in plan
    assert "Python" not in plan


def test_word_count_is_a_partial_then_final_aggregate(spark):
    plan = _plan(words.word_counts(spark.read.parquet(f"{sf_dir('sf0.001')}/text_lines.parquet")))
    assert "partial_count" in plan and "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_global_preview_keeps_n_rows_per_task(spark):
    plan = _plan(ads.run_preview_rows(spark, sf_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_broker_word_counts_stay_in_the_jvm(spark):
    from tally.streaming.jobs import record_text, tick_word_counts

    records = spark.read.parquet(f"{sf_dir('sf0.001')}/topic_records.parquet")
    plan = _plan(tick_word_counts(record_text(records), "timestamp", 3, nonword=True))
    assert "Python" not in plan and "partial_count" in plan
