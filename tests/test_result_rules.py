"""Rules of single reports that ordinary data seldom touches, on rows made up for these tests."""

import datetime

import pytest
from panels import write_raw

from pitfolio.operators import cleaning, weights
from pitfolio.plans import jobs


def test_every_row_of_a_conflicting_key_is_quarantined(spark):
    ratios = [(1, 2000, 1, 1.0), (1, 2000, 1, 2.0), (1, 2000, 1, float("nan")), (2, 2000, 1, 3.0), (2, 2000, 1, float("nan"))]
    found = jobs.bad_row_quarantine(spark, write_raw([(1, 2000, 1, ".1", 10)], ratios)).collect()
    assert [(r["permno"], r["reason"]) for r in found] == [(1, "conflicting_key")] * 3


def test_load_lag_counts_whole_days_in_any_time_zone(spark):
    # Clocks go forward between the month end and the load.
    row = [(1, "29FEB2020", ".1", datetime.datetime(2020, 4, 1, 0, 30))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        raw = spark.createDataFrame(row, "permno long, date string, ret string, loaded_at timestamp_ntz")
        assert [(r["max_lag_days"], r["late_rows"]) for r in cleaning.late_row_report(raw).collect()] == [(32, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize(("total", "valid"), [(0.9999989995, True), (0.9999989994, False), (1.0000010004, True), (1.0000010005, False)])
def test_weight_totals_are_rounded_before_they_are_judged(spark, total, valid):
    day = datetime.date(2020, 1, 31)
    target = spark.createDataFrame([("s", day, 1, total)], "strategy string, buy_date date, permno long, weight double")
    prices = spark.createDataFrame([(1, datetime.date(2020, 2, 29), 0.1)], "permno long, date date, ret double")
    assert weights.weight_validation(target, prices).first()["valid"] == valid


def test_holdout_has_a_row_for_a_period_without_months(spark):
    months = [(2015 + m // 12, m % 12 + 1) for m in range(10)]
    prices = [(a, y, m, f".0{(a * m) % 7 + 1}", 10) for a in (1, 2, 3) for y, m in months]
    ratios = [(a, y, m, a + m) for a in (1, 2, 3) for y, m in months]
    found = jobs.holdout_validation(spark, write_raw(prices, ratios, trials=[(1, 2, 1, 0.5, 1)])).collect()
    assert {r["period"]: r["months"] for r in found} == {"train": 7, "test": 0, "full": 7}
