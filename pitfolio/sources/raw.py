"""Vendor inputs read with declared schemas, never inferred.

The vendor delivers headed, tab-separated text files; the same tables may
also arrive as Parquet.  Either way the column types are fixed here, so a
dirty value can never change a column's type, and dates and returns stay
text until the cleaning step parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("permno", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("ret", T.StringType()),
        T.StructField("sic2", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("comnam", T.StringType()),
        T.StructField("prc", T.DoubleType()),
        T.StructField("shrout", T.LongType()),
        T.StructField("vol", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The vendor's ratio columns, in file order.
RATIO_COLUMNS = [
    "bm", "pe_ratio", "ps_ratio", "pcf_ratio", "ev_ebitda",
    "roa", "roe", "gross_margin", "net_margin", "op_margin",
    "debt_assets", "debt_equity", "current_ratio", "quick_ratio", "cash_ratio",
    "asset_turnover", "inventory_turnover", "receivable_turnover",
    "dividend_yield", "price_book", "accruals",
    "rd_sales", "adv_sales", "staff_sales",
]

RAW_RATIOS_SCHEMA = T.StructType(
    [
        T.StructField("permno", T.LongType()),
        T.StructField("public_date", T.StringType()),
        T.StructField("adate", T.StringType()),
        T.StructField("qdate", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATIO_COLUMNS]
)

TARGET_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("strategy", T.StringType()),
        T.StructField("buy_date", T.DateType()),
        T.StructField("permno", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("f", T.IntegerType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("k", T.IntegerType()),
    ]
)


# Timestamp text in the vendor's tab-separated files.
TSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None, null_value: str = ""
) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` is ``"parquet"`` or ``"tsv"`` (headed, tab-separated text, the
    vendor's delivery format); by default it follows the file suffix.
    Text is read without trimming or recasing, so values arrive as delivered.
    In text files ``null_value`` marks a missing value (by default an empty
    field); a quoted empty field is an empty string.
    """
    if fmt is None:
        fmt = "tsv" if path.rstrip("/").endswith((".csv", ".tsv", ".txt")) else "parquet"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "tsv":
        return (
            spark.read.schema(schema)
            .option("sep", "\t")
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value)
            .option("emptyValue", "")
            .option("timestampNTZFormat", TSV_TIMESTAMP_FORMAT)
            .csv(path)
        )
    raise ValueError(f"unknown format {fmt!r}")


def read_raw_prices(spark: SparkSession, path: str, fmt: str | None = None, null_value: str = "") -> DataFrame:
    """Raw monthly returns, one row per delivered row (repeats and restatements included)."""
    return read_table(spark, path, RAW_PRICES_SCHEMA, fmt, null_value)


def read_raw_ratios(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw financial ratios by publication date."""
    return read_table(spark, path, RAW_RATIOS_SCHEMA, fmt)


def read_target_weights(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """User strategies' target weights at their rebalance dates."""
    return read_table(spark, path, TARGET_WEIGHTS_SCHEMA, fmt)


def read_trials(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Parameter settings of a strategy search."""
    return read_table(spark, path, TRIALS_SCHEMA, fmt)
