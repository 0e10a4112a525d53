"""Date and return text parsing, schedules and feature scaling on small rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitfolio.functions.parsing import month_end, parse_return, valid_date_text
from pitfolio.operators.calendar import rebalance_dates
from pitfolio.operators.features import normalize_features


def test_month_end_parsing(spark):
    cases = {
        "29JAN2021": datetime.date(2021, 1, 31),
        "29feb2020": datetime.date(2020, 2, 29),
        "1Jan2021": datetime.date(2021, 1, 31),
        "31SEP2004": None,
        "001JAN2020": None,
        " 1JAN2020": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.d, r.ok) for r in df.select("t", month_end("t").alias("d"), valid_date_text("t").alias("ok")).collect()}
    for k, v in cases.items():
        assert got[k][0] == v, k
        assert got[k][1] == (v is not None), k


def test_return_parsing(spark):
    cases = {".05": 0.05, "-.05": -0.05, "0": 0.0, "1.25": 1.25, "-1.0": -1.0, "12.": 12.0, " .3 ": 0.3,
             "C": None, "B": None, "": None, "1d": None, "NaN": None, "1e5": None, ".": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_return("t").alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k


@pytest.mark.parametrize("months,lookback,freq,count", [(324, 1, 1, 323), (324, 3, 1, 321), (324, 9, 7, 45), (396, 9, 7, 56)])
def test_rebalance_counts(spark, months, lookback, freq, count):
    cal = spark.range(months).select(F.col("id").cast("int").alias("idx"), F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    assert rebalance_dates(cal, lookback, 1, freq).count() == count


def test_rebalance_rejects_zero_lookback(spark):
    cal = spark.range(3).select(F.col("id").cast("int").alias("idx"), F.current_date().alias("date"))
    with pytest.raises(ValueError):
        rebalance_dates(cal, 0, 1, 1)


def test_normalize_unit_length_and_zero_stays_zero(spark):
    df = spark.createDataFrame([(1, datetime.date(2020, 1, 31), 3.0, 4), (2, datetime.date(2020, 1, 31), 0.0, 0), (3, datetime.date(2020, 1, 31), 1.0, None)],
                               "permno long, date date, a double, sic2 int")
    got = {r.permno: list(r.features) for r in normalize_features(df, ["a"]).collect()}
    assert got[1] == pytest.approx([0.6, 0.8]) and got[2] == [0.0, 0.0] and 3 not in got
