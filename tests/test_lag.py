"""Lags and lost offsets when a partition is cut into many stretches."""

import pytest

from tally.plans import lag
from tests.support import assert_matches_sql, sf_dir


@pytest.mark.parametrize("run, sql", [
    (lag.run_lag_history, lag.LAG_HISTORY_SQL), (lag.run_lost_offsets, lag.LOST_OFFSETS_SQL)])
def test_short_stretches_change_nothing(spark, monkeypatch, run, sql):
    monkeypatch.setattr(lag, "STRETCH", 7)
    monkeypatch.setattr(lag, "STRETCH_MICROS", 900_000_000)
    assert_matches_sql(run(spark, sf_dir("sf0.001")), sql, sf_dir("sf0.001"))
