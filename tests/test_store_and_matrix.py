"""Versions of stored tables, and the return matrix in both forms."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitfolio.operators import analytics
from pitfolio.sources.store import read_store, write_store


def _values(df):
    return sorted(r.id for r in df.select("id").collect())


def test_a_write_that_breaks_off_leaves_the_earlier_version(spark, tmp_path):
    path = str(tmp_path / "panel")
    with pytest.raises(FileNotFoundError, match="no complete version"):
        read_store(spark, path, "prices")
    write_store(spark, path, {"prices": spark.range(3), "ratios": spark.range(2)}, {"prices": []})
    before = read_store(spark, path, "prices", "ratios")
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost")).cast("long")))
    with pytest.raises(Exception, match="lost"):
        write_store(spark, path, {"prices": spark.range(9), "ratios": broken})
    assert [_values(t) for t in read_store(spark, path, "prices", "ratios")] == [[0, 1, 2], [0, 1]]
    write_store(spark, path, {"prices": spark.range(4), "ratios": spark.range(1)})
    assert [_values(t) for t in read_store(spark, path, "prices", "ratios")] == [[0, 1, 2, 3], [0]]
    # Who opened the earlier version still reads it.
    assert [_values(t) for t in before] == [[0, 1, 2], [0, 1]]


def test_blocks_hold_the_wide_matrix(spark):
    days = [datetime.date(2020, 1, 31), datetime.date(2020, 2, 29)]
    rows = [(p, d, p / 1000 + i) for i, d in enumerate(days) for p in (3, 250, 255, 256, 9000) if (p, i) != (250, 1)] + [(4, days[1], None)]
    prices = spark.createDataFrame(rows, "permno long, date date, ret double")
    blocks = analytics.return_blocks(prices).collect()
    found = {(r.date, p): ret for r in blocks for p, ret in zip(r.permnos, r.rets, strict=True)}
    wide = {r.date: r.asDict() for r in analytics.return_matrix(prices).collect()}
    assert found == {(d, p): wide[d][str(p)] for d in days for p in (3, 4, 250, 255, 256, 9000)}
    assert analytics.return_matrix(prices, [256, 3, 7]).columns == ["date", "256", "3", "7"]


def test_blocks_take_more_assets_than_a_wide_table(spark):
    prices = spark.range(50_000).select(F.col("id").alias("permno"), F.lit(datetime.date(2020, 1, 31)).alias("date"), (F.col("id") / 2).alias("ret"))
    blocks = analytics.return_blocks(prices)
    assert blocks.select(F.sum(F.size("rets"))).first()[0] == 50_000
    assert blocks.filter(~F.forall(F.arrays_zip("permnos", "rets"), lambda z: z["permnos"] / 2 == z["rets"])).count() == 0
