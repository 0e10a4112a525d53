"""Cross-sectional and per-asset analytics of the clean panel.

All of these are aggregates or windows keyed by asset, date, sector or
feature.  Windows are partitioned by asset (one asset's months per task) or
by date and feature; aggregates combine map-side, so a sector holding a
large share of the assets costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitfolio.functions.stats import fall_from, safe_div


def month_number(c: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month``): integer arithmetic on month ends."""
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d)


def next_month_end(c: str | Column) -> Column:
    """The last day of the calendar month after the given date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.last_day(F.add_months(d, 1))


def unpivot_features(ratios: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long form ``permno, date, feature, value`` of the named ratio columns; no rows if none are named."""
    if not features:
        nothing = ratios.select("permno", "date", F.lit("").alias("feature"), F.lit(None).cast("double").alias("value"))
        return nothing.filter(F.lit(False))
    return ratios.unpivot(["permno", "date"], list(features), "feature", "value")


def panel_coverage(prices: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per date: assets with a price row, with a non-null return, with a ratio row, with both."""
    p = prices.select("permno", "date", F.lit(True).alias("p"), F.col("ret").isNotNull().alias("r"))
    q = ratios.select("permno", "date", F.lit(True).alias("q"))
    both = p.join(q, ["permno", "date"], "full_outer")
    return both.groupBy("date").agg(
        F.count_if(F.col("p")).alias("priced"),
        F.count_if(F.col("r")).alias("with_return"),
        F.count_if(F.col("q")).alias("with_ratios"),
        F.count_if(F.col("p") & F.col("q")).alias("both"),
    )


def asset_gaps(prices: DataFrame) -> DataFrame:
    """Each asset's span, rows present, months missing inside the span and null returns."""
    agg = prices.groupBy("permno").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("months"),
        F.count("ret").alias("priced"),
    )
    span = month_number("last_date") - month_number("first_date") + 1
    return agg.select(
        "permno",
        "first_date",
        "last_date",
        "months",
        (span - F.col("months")).cast("long").alias("missing"),
        (F.col("months") - F.col("priced")).alias("null_returns"),
    )


def asset_return_stats(prices: DataFrame) -> DataFrame:
    """Per asset: rows, non-null returns, mean, deviation, extremes, annualised Sharpe, span."""
    agg = prices.groupBy("permno").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("ret").alias("priced"),
        F.avg("ret").alias("mean"),
        F.stddev_samp("ret").alias("std"),
        F.min("ret").alias("min_ret"),
        F.max("ret").alias("max_ret"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        "permno", "months", "priced", "mean", "std", "min_ret", "max_ret",
        (F.lit(math.sqrt(12.0)) * safe_div(F.col("mean"), F.when(F.col("std") != 0, F.col("std")))).alias("sharpe"),
        "first_date", "last_date",
    )


def asset_drawdowns(prices: DataFrame) -> DataFrame:
    """Worst loss from the running peak and final growth per asset, over its non-null returns."""
    rows = prices.filter(F.col("ret").isNotNull()).select("permno", "date", "ret")
    w = Window.partitionBy("permno").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("wealth", F.product(F.col("ret") + 1).over(w))
    rows = rows.withColumn("dd", fall_from("wealth", F.max("wealth").over(w)))
    agg = rows.groupBy("permno").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("dd").alias("max_drawdown"),
        F.min_by("date", F.struct("dd", "date")).alias("trough_date"),
        F.max_by("wealth", "date").alias("final_wealth"),
    )
    return agg.select("permno", "months", "max_drawdown", "trough_date", "final_wealth")


def sector_returns(prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Equal-weight return of each sector per date, with asset counts (null sectors left out)."""
    tagged = prices.join(sectors.filter(F.col("sic2").isNotNull()), "permno")
    return tagged.groupBy("sic2", "date").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count("ret").alias("priced"),
        F.avg("ret").alias("ret"),
    )


def sector_year_rollup(prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return statistics by (sector, year), by sector, and overall, in one grouping-sets table."""
    tagged = prices.join(sectors.filter(F.col("sic2").isNotNull()), "permno").withColumn(
        "year", F.year("date")
    )
    agg = tagged.rollup("sic2", "year").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count("ret").alias("priced"),
        F.count_distinct("permno").alias("assets"),
        F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("std_ret"),
    )
    level = F.when(F.col("gid") == 0, "sector_year").when(F.col("gid") == 1, "sector").otherwise("all")
    return agg.select(level.alias("level"), "sic2", "year", "rows", "priced", "assets", "mean_ret", "std_ret")


def ratio_zscores(ratios: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cross-sectional z-score of every feature within each date."""
    long = unpivot_features(ratios, features)
    stats = long.groupBy("date", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mu"),
        F.stddev_samp("value").alias("sd"),
    )
    joined = long.join(stats, ["date", "feature"])
    z = F.when((F.col("n") >= 2) & (F.col("sd") != 0), (F.col("value") - F.col("mu")) / F.col("sd"))
    return joined.select("permno", "date", "feature", "value", z.alias("z"))


def ratio_return_correlation(prices: DataFrame, ratios: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per ratio date and feature: Pearson correlation of the feature with next month's return."""
    long = unpivot_features(ratios, features).withColumn("next_date", next_month_end("date"))
    nxt = prices.select("permno", F.col("date").alias("next_date"), F.col("ret").alias("next_ret"))
    pairs = long.join(nxt, ["permno", "next_date"], "left").filter(
        F.col("value").isNotNull() & F.col("next_ret").isNotNull()
    )
    agg = long.select("date", "feature").distinct().join(
        pairs.groupBy("date", "feature").agg(
            F.count(F.lit(1)).alias("pairs"),
            F.corr("value", "next_ret").alias("c"),
            F.var_samp("value").alias("vx"),
            F.var_samp("next_ret").alias("vy"),
        ),
        ["date", "feature"],
        "left",
    )
    ok = (F.col("pairs") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select(
        "date", "feature", F.coalesce(F.col("pairs"), F.lit(0).cast("long")).alias("pairs"), F.when(ok, F.col("c")).alias("ic")
    )


def rolling_asset_beta(prices: DataFrame, market: DataFrame, months: int = 36, min_pairs: int = 24) -> DataFrame:
    """Each asset's market beta over the trailing ``months`` calendar months ending at each row.

    A range frame over the month number, so gaps simply leave rows out of the
    window.  Null below ``min_pairs`` pairs or for zero market variance.
    """
    rows = prices.select("permno", "date", "ret").join(market.select("date", "market_ret"), "date", "left")
    rows = rows.withColumn("m", month_number("date"))
    w = Window.partitionBy("permno").orderBy("m").rangeBetween(-(months - 1), 0)
    both = F.col("ret").isNotNull() & F.col("market_ret").isNotNull()
    pairs = F.count_if(both).over(w)
    cov = F.covar_samp(F.when(both, F.col("ret")), F.when(both, F.col("market_ret"))).over(w)
    var = F.var_samp(F.when(both, F.col("market_ret"))).over(w)
    out = rows.select("permno", "date", pairs.alias("pairs"), cov.alias("cov"), var.alias("var"))
    beta = F.when((F.col("pairs") >= min_pairs) & (F.col("var") != 0), F.col("cov") / F.col("var"))
    return out.select("permno", "date", "pairs", beta.alias("beta"))


def asof_ratio_join(prices: DataFrame, ratios: DataFrame) -> DataFrame:
    """Attach to each price row the asset's latest ratio row dated strictly before it.

    An as-of join: price and ratio rows of one asset are merged in date order
    (price rows first on ties, so a same-date ratio never matches) and the
    last ratio seen is carried forward.
    """
    p = prices.select("permno", "date", "ret", F.lit(0).alias("kind"), F.lit(None).cast("struct<d:date,s:int>").alias("rt"))
    r = ratios.select(
        "permno", "date", F.lit(None).cast("double").alias("ret"), F.lit(1).alias("kind"),
        F.struct(F.col("date").alias("d"), F.col("sic2").cast("int").alias("s")).alias("rt"),
    )
    w = Window.partitionBy("permno").orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = p.unionByName(r).withColumn("last_rt", F.last("rt", ignorenulls=True).over(w))
    out = merged.filter(F.col("kind") == 0)
    stale = (month_number("date") - month_number("last_rt.d")).cast("int")
    return out.select(
        "permno", "date", "ret", F.col("last_rt.d").alias("ratio_date"), stale.alias("months_stale"), F.col("last_rt.s").alias("sic2")
    )


def approx_return_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/5/50/95/99 % cross-sectional return quantiles per date (a mergeable sketch)."""
    q = F.percentile_approx("ret", [0.01, 0.05, 0.5, 0.95, 0.99], accuracy)
    agg = prices.filter(F.col("ret").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("priced"), q.alias("q"))
    return agg.select(
        "date", "priced", *[F.col("q")[i].alias(n) for i, n in enumerate(["q01", "q05", "q50", "q95", "q99"])]
    )


def approx_distinct_assets(prices: DataFrame, sectors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog estimate of distinct priced assets per (sector, year)."""
    tagged = prices.join(sectors, "permno", "left").withColumn("year", F.year("date"))
    return tagged.groupBy("sic2", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(F.col("ret").isNotNull(), F.col("permno")), rsd).alias("assets"),
    )


def return_matrix(prices: DataFrame, assets: Sequence[int] | None = None) -> DataFrame:
    """Wide ``date x permno`` table of returns, gaps null.

    With ``assets``, exactly these columns in this order; without, all assets by id, whose ids are looked up first since they name
    the columns.  :func:`return_blocks` holds the same matrix without a column per asset.
    """
    if assets is None:
        assets = [row.permno for row in prices.select("permno").distinct().orderBy("permno").collect()]
    return prices.groupBy("date").pivot("permno", list(assets)).agg(F.first("ret"))


#: Asset ids side by side in one block of the return matrix.
BLOCK_IDS = 256


def return_blocks(prices: DataFrame) -> DataFrame:
    """The return matrix in blocks: ``date, block, permnos, rets``.

    A block covers :data:`BLOCK_IDS` neighbouring ids.  ``permnos`` lists those that exist, the same in every row of the
    block, and ``rets`` has their returns in that order, gaps null.  Rows of equal ``permnos`` stack to a dense matrix.
    """
    dealt = prices.select("date", "permno", "ret", F.floor(F.col("permno") / BLOCK_IDS).alias("block"))
    ids = dealt.groupBy(F.col("block").alias("own")).agg(F.array_sort(F.collect_set("permno")).alias("permnos"))
    rows = dealt.groupBy("date", "block").agg(F.map_from_entries(F.collect_list(F.struct("permno", "ret"))).alias("held"))
    rets = F.transform("permnos", lambda p: F.try_element_at("held", p))
    return rows.join(ids, F.col("block") == F.col("own")).select("date", "block", "permnos", rets.alias("rets"))
