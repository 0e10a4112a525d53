"""Keep clean prices and the monthly market return current as raw rows arrive.

Raw return files land in a folder over time.  A Structured Streaming query
reads them and keeps, per ``(permno, date)``, the winning row under the same
rule as batch cleaning (latest load, then greater return).  That rule is a
``max`` over a struct, so the winner of all rows is the winner of each
batch's winners: the query needs no state, late rows of any lag simply update
their month (no watermark drops them), and replaying a micro-batch cannot
change the result.

Each micro-batch writes its winners into a change log partitioned by
``batch_id``; rewriting a batch overwrites exactly its own partition, so a
restart that replays the last batch leaves the same files.  A batch has as many
files as its size needs, however many months it touches.
The current table is the winner over the log.  The market return of every
month a batch touched is recomputed from the log (whose rows are sorted by month, so
that others are skipped) and logged by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitfolio.operators.cleaning import CLEAN_PRICE_COLUMNS, PRICE_CARRIED, parse_price_rows, price_quarantine
from pitfolio.sources.raw import RAW_PRICES_SCHEMA


def raw_price_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw return files arriving in ``landing_dir`` (Parquet, declared schema), oldest files first."""
    reader = spark.readStream.schema(RAW_PRICES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _winner_struct():
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("ret").isNotNull().alias("has_ret"),
        F.col("ret").alias("ret"),
        *[F.col(c).alias(c) for c in PRICE_CARRIED if c != "loaded_at"],
    )


def _winners(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("permno", "date").agg(F.max(_winner_struct()).alias("w"))
    return best.select("permno", "date", F.col("w.ret").alias("ret"), *[F.col(f"w.{c}").alias(c) for c in PRICE_CARRIED])


def _market(prices: DataFrame) -> DataFrame:
    return prices.groupBy("date").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count("ret").alias("priced"),
        F.avg("ret").alias("market_ret"),
    )


#: Changed rows in one file of the log.
FILE_ROWS = 1_000_000


def _log_batch(df: DataFrame, path: str, batch_id: int, files: int) -> None:
    """Write the rows of a batch, sorted by month, in place of those it wrote before."""
    rows = df.coalesce(files).withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions("batch_id", "date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _upsert(store_dir: str):
    changes_path = f"{store_dir}/price_changes"
    market_path = f"{store_dir}/market_changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = _winners(batch).select(*CLEAN_PRICE_COLUMNS).persist()
        # One value per month.
        touched = {row.date: row["count"] for row in changed.groupBy("date").count().collect()}
        if touched:
            _log_batch(changed, changes_path, batch_id, -(-sum(touched.values()) // FILE_ROWS))
            log = batch.sparkSession.read.parquet(changes_path).filter(F.col("date").isin(list(touched)))
            _log_batch(_market(_winners(log)), market_path, batch_id, 1)
        changed.unpersist()

    return apply


def start_price_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest queries: the upsert of clean prices (and market) and the quarantine sink.

    With ``available_now`` the queries process every file present and stop;
    otherwise they keep running.  ``checkpoint_dir`` must be shared storage:
    restarting with the same folder resumes after the last committed batch.
    """
    stream = raw_price_stream(spark, landing_dir, max_files_per_trigger)
    parsed = parse_price_rows(stream).filter(F.col("date").isNotNull())
    w = (
        parsed.writeStream.foreachBatch(_upsert(store_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/prices")
    )
    q = (
        price_quarantine(stream)
        .writeStream.format("parquet")
        .option("path", f"{store_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    if available_now:
        w = w.trigger(availableNow=True)
        q = q.trigger(availableNow=True)
    return [w.start(), q.start()]


def current_prices(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean prices table as of the last committed micro-batch."""
    log = spark.read.parquet(f"{store_dir}/price_changes").drop("batch_id")
    return _winners(log).select(*CLEAN_PRICE_COLUMNS)


def current_market(spark: SparkSession, store_dir: str) -> DataFrame:
    """The monthly market return as of the last committed micro-batch: ``date, assets, priced, market_ret``."""
    log = spark.read.parquet(f"{store_dir}/market_changes")
    latest = log.groupBy("date").agg(F.max_by(F.struct("assets", "priced", "market_ret"), "batch_id").alias("m"))
    return latest.select("date", "m.assets", "m.priced", "m.market_ret")


def quarantined_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Raw rows the stream refused, with source and reason."""
    return spark.read.parquet(f"{store_dir}/quarantine")
