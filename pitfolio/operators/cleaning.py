"""Cleaning of the vendor's monthly returns and financial ratios.

Two raw tables become two clean ones keyed by ``(permno, date)``, with
``date`` the month end.  Every reduction here is an aggregate (never a
sort-based window), so Spark combines rows map-side before the shuffle and a
key that arrives thousands of times costs no more than one that arrives once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.functions.parsing import month_end, parse_return, valid_date_text
from pitfolio.functions.stats import nan_to_null

DEFAULT_MAX_TIME = "2023"
DEFAULT_MAX_NA = 20_000

# Columns of the raw return file carried unchanged into clean prices.
PRICE_CARRIED = ["ticker", "comnam", "prc", "shrout", "vol", "loaded_at"]
CLEAN_PRICE_COLUMNS = ["permno", "date", "ret"] + PRICE_CARRIED


def cutoff_date(max_time: str) -> Column:
    """A cutoff such as ``'2017'`` read as a date, i.e. 2017-01-01."""
    return F.lit(max_time).cast("date")


def time_cutoff(df: DataFrame, max_time: str = DEFAULT_MAX_TIME, date_col: str = "date") -> DataFrame:
    """Keep rows dated on or before the cutoff; a year-only cutoff keeps the years before it."""
    return df.filter(F.col(date_col) <= cutoff_date(max_time))


# ---------------------------------------------------------------- prices

def parse_price_rows(raw_prices: DataFrame) -> DataFrame:
    """Raw rows with ``date`` parsed to its month end and ``ret`` parsed to a number.

    Rows are kept one for one; ``date_text`` and ``ret_text`` keep the raw text.
    """
    return raw_prices.select(
        "permno",
        F.col("date").alias("date_text"),
        month_end("date").alias("date"),
        F.col("ret").alias("ret_text"),
        parse_return("ret").alias("ret"),
        "sic2",
        *PRICE_CARRIED,
    )


def _winner(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: latest ``loaded_at``, then greater ``ret`` (null lowest).

    Implemented as ``max`` over a struct whose field order is the priority
    order, so it is an ordinary partial aggregate: associative, order-free and
    skew-proof.  The remaining fields only make exact ties deterministic.
    """
    prio = F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("ret").isNotNull().alias("has_ret"),
        F.col("ret").alias("ret"),
        *[F.col(c).alias(c) for c in PRICE_CARRIED if c != "loaded_at"],
    )
    best = df.groupBy(*keys).agg(F.max(prio).alias("w"))
    return best.select(*keys, F.col("w.ret").alias("ret"), *[F.col(f"w.{c}").alias(c) for c in PRICE_CARRIED])


def clean_prices(raw_prices: DataFrame, max_time: str | None = DEFAULT_MAX_TIME) -> DataFrame:
    """The clean prices table: one row per ``(permno, date)``, numeric ``ret``.

    Rows with invalid date text are left out (see :func:`price_quarantine`);
    several rows of one asset-month reduce to the latest load, identical rows
    count once, and a tie on load time keeps the greater return.
    ``max_time=None`` applies no cutoff.
    """
    parsed = parse_price_rows(raw_prices).filter(F.col("date").isNotNull())
    clean = _winner(parsed, ["permno", "date"]).select(*CLEAN_PRICE_COLUMNS)
    return clean if max_time is None else time_cutoff(clean, max_time)


def clean_returns(raw_prices: DataFrame, max_time: str | None = DEFAULT_MAX_TIME) -> DataFrame:
    """``permno, date, ret`` of the clean prices table, reading only the columns the rule needs.

    The winning return depends only on (load time, has a return, return), so
    this reduces a narrow row per asset-month and lets the scan skip the wide
    text columns; the ``ret`` equals that of :func:`clean_prices`.
    """
    rows = raw_prices.select(
        "permno", month_end("date").alias("date"), parse_return("ret").alias("ret"), "loaded_at"
    ).filter(F.col("date").isNotNull())
    prio = F.struct(F.col("loaded_at"), F.col("ret").isNotNull().alias("has_ret"), F.col("ret"))
    best = rows.groupBy("permno", "date").agg(F.max(prio).alias("w")).select("permno", "date", F.col("w.ret").alias("ret"))
    return best if max_time is None else time_cutoff(best, max_time)


def merge_price_rows(existing: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Upsert raw rows into a clean prices table under the same winner rule.

    Because the rule is a ``max``, merging the existing winners with new rows
    gives the same table as cleaning all rows at once.
    """
    parsed = parse_price_rows(batch_raw).filter(F.col("date").isNotNull()).select(*CLEAN_PRICE_COLUMNS)
    return _winner(existing.select(*CLEAN_PRICE_COLUMNS).unionByName(parsed), ["permno", "date"]).select(
        *CLEAN_PRICE_COLUMNS
    )


def price_quarantine(raw_prices: DataFrame) -> DataFrame:
    """Raw return rows refused by cleaning, with the reason."""
    return raw_prices.filter(~valid_date_text("date")).select(
        F.lit("raw_prices").alias("source"),
        F.lit("bad_date").alias("reason"),
        "permno",
        F.col("date").alias("date_text"),
    )


def first_sector(raw_prices: DataFrame) -> DataFrame:
    """Each asset's earliest non-null ``sic2`` by parsed date (same-month ties: smallest).

    Every asset with at least one valid-date row gets a row; ``sic2`` is null
    when the asset never has a sector.  File order plays no part.
    """
    dated = raw_prices.select("permno", month_end("date").alias("date"), "sic2").filter(F.col("date").isNotNull())
    earliest = F.min(F.when(F.col("sic2").isNotNull(), F.struct("date", "sic2")))
    return dated.groupBy("permno").agg(earliest.alias("s")).select("permno", F.col("s.sic2").alias("sic2"))


def duplicate_key_report(raw_prices: DataFrame) -> DataFrame:
    """Asset-months delivered more than once, with how many rows, distinct rows and versions."""
    dated = raw_prices.withColumn("mdate", month_end("date")).filter(F.col("mdate").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in raw_prices.columns])
    out = dated.groupBy("permno", F.col("mdate").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("versions"),
        (F.count_distinct("ret") + F.max(F.col("ret").isNull().cast("int"))).alias("distinct_returns"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return out.filter(F.col("rows") >= 2)


def late_row_report(raw_prices: DataFrame, late_days: int = 31) -> DataFrame:
    """Per month: rows, rows loaded more than ``late_days`` after month end, worst lag, restated keys."""
    dated = raw_prices.select("permno", month_end("date").alias("date"), "loaded_at").filter(
        F.col("date").isNotNull()
    )
    # Whole days between two calendar dates, whatever the session's time zone does to its clock.
    dated = dated.withColumn("lag_days", F.datediff(F.col("loaded_at").cast("date"), "date"))
    per_key = dated.groupBy("date", "permno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("lag_days") > late_days).cast("long")).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_distinct("loaded_at").alias("versions"),
    )
    return per_key.groupBy("date").agg(
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_lag_days").alias("max_lag_days"),
        F.count_if(F.col("versions") >= 2).alias("restated_keys"),
    )


# ---------------------------------------------------------------- ratios

@dataclass(frozen=True)
class RatioProfile:
    """Null counts of the ratio columns over all valid-date raw rows, before any cutoff.

    ``months`` is the span of the valid dates in months: an upper bound on
    the calendar length, used to size calendar-derived tables.
    """

    rows: int
    nulls: dict[str, int]
    months: int

    def kept(self, max_na: int = DEFAULT_MAX_NA) -> list[str]:
        """Columns with at most ``max_na`` nulls, in table order (an absolute count, not a share)."""
        return [c for c in self.nulls if self.nulls[c] <= max_na]


def dated_ratio_rows(raw_ratios: DataFrame) -> DataFrame:
    """Valid-date ratio rows with the month-end ``date``, NaN turned into null."""
    ratio_cols = [c for c in raw_ratios.columns if c not in ("permno", "public_date", "adate", "qdate")]
    return raw_ratios.select(
        "permno",
        month_end("public_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in ratio_cols],
    ).filter(F.col("date").isNotNull())


def ratio_null_counts(raw_ratios: DataFrame) -> DataFrame:
    """One row per ratio column: ``column``, ``nulls`` (null or NaN), ``rows`` counted."""
    dated = dated_ratio_rows(raw_ratios)
    cols = [c for c in dated.columns if c not in ("permno", "date")]
    wide = dated.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column, nulls)", "rows")


def profile_ratios(raw_ratios: DataFrame) -> RatioProfile:
    """Run the one profiling pass that fixes the ratio columns (collects one small row)."""
    dated = dated_ratio_rows(raw_ratios)
    cols = [c for c in dated.columns if c not in ("permno", "date")]
    span = F.months_between(F.max("date"), F.min("date")).cast("long") + 1
    row = dated.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.coalesce(span, F.lit(0).cast("long")).alias("__months"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    ).first()
    return RatioProfile(rows=int(row["__rows"]), nulls={c: int(row[c]) for c in cols}, months=int(row["__months"]))


def complete_ratio_rows(raw_ratios: DataFrame, kept: list[str]) -> DataFrame:
    """Valid-date rows with a value in every kept column; repeats stay, dropped columns never remove a row."""
    dated = dated_ratio_rows(raw_ratios)
    cond = F.lit(True)
    for c in kept:
        cond = cond & F.col(c).isNotNull()
    return dated.filter(cond).select("permno", "date", *kept)


def _ratio_versions(complete: DataFrame, kept: list[str]) -> DataFrame:
    """Per key: the least and greatest complete row; equal means one distinct row."""
    row = F.struct(*[F.col(c) for c in kept]) if kept else F.struct(F.lit(0).alias("_"))
    return complete.groupBy("permno", "date").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def unique_ratio_rows(complete: DataFrame, kept: list[str]) -> DataFrame:
    """Identical rows once; keys still holding different complete rows are left out."""
    versions = _ratio_versions(complete, kept).filter(F.col("lo") == F.col("hi"))
    return versions.select("permno", "date", *[F.col(f"lo.{c}").alias(c) for c in kept])


def conflicting_ratio_keys(complete: DataFrame, kept: list[str]) -> DataFrame:
    """Keys ``(permno, date)`` that hold more than one distinct complete row."""
    return _ratio_versions(complete, kept).filter(F.col("lo") != F.col("hi")).select("permno", "date")


def attach_sector(ratios: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each asset's sector; ratio rows of assets with no valid return row disappear."""
    return ratios.join(sectors.select("permno", "sic2"), "permno", "inner")


def clean_ratios(
    raw_ratios: DataFrame,
    raw_prices: DataFrame,
    kept: list[str],
    max_time: str | None = DEFAULT_MAX_TIME,
) -> DataFrame:
    """The clean ratios table: ``permno, date, <kept ratios>, sic2``, one row per key.

    ``kept`` comes from :func:`profile_ratios` on the uncut data, so a
    training cutoff never changes which columns a model sees.
    """
    complete = complete_ratio_rows(raw_ratios, kept)
    unique = unique_ratio_rows(complete, kept)
    out = attach_sector(unique, first_sector(raw_prices)).select("permno", "date", *kept, "sic2")
    return out if max_time is None else time_cutoff(out, max_time)


def ratio_quarantine(raw_ratios: DataFrame, kept: list[str]) -> DataFrame:
    """Raw ratio rows refused by cleaning: invalid publication date, or a conflicting key (all its rows, incomplete ones too)."""
    bad = raw_ratios.filter(~valid_date_text("public_date")).select(
        F.lit("raw_ratios").alias("source"),
        F.lit("bad_date").alias("reason"),
        "permno",
        F.col("public_date").alias("date_text"),
    )
    conflicts = conflicting_ratio_keys(complete_ratio_rows(raw_ratios, kept), kept)
    dated = raw_ratios.select("permno", F.col("public_date").alias("date_text"), month_end("public_date").alias("date"))
    conflicted = dated.join(conflicts, ["permno", "date"], "left_semi")
    return bad.unionByName(
        conflicted.select(
            F.lit("raw_ratios").alias("source"),
            F.lit("conflicting_key").alias("reason"),
            "permno",
            "date_text",
        )
    )

