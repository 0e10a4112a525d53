"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitfolio.sources.store import workspace

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on the executors that did it.  Counts per key are stored before they are joined
    back to their rows, too: Spark splits a hot key of a join only if both sides
    come straight from a shuffle, without an aggregate in between.
    """
    path = f"{workspace(df.sparkSession)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def slices(df: DataFrame) -> int:
    """Number of parts among which a hot key is dealt: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``name`` (long).

    A key may hold most of the rows: its rows are dealt into slices by the
    hash of ``order``, numbered there, and shifted by the counts of the
    slices before.  ``df`` is read twice, so pass a stored table.
    """
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices(df))).cast("int"))
    counts = dealt.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col(key).alias("_key"), F.col("_slice").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")
    )
    local = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)) - 1
    return (
        dealt.withColumn("_local", local)
        .join(shifts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_part")))
        .withColumn(name, F.col("_local") + F.col("_shift"))
        .drop("_slice", "_local", "_key", "_part", "_shift")
    )


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """Store the rows in one order over the whole table.

    ``_place`` rises with the order, and ``_range`` names the stretch of the order that one task
    sorted.  Stretches are about even in size, whatever a single key holds.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(ranges.withColumn("_place", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_place", 33))


def running_sums(ordered: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """Running totals of ``values`` (this row included) within each key of an :func:`in_order` table.

    The table's order must start with ``keys``, which have no nulls.  Totals run within a stretch and are
    shifted by what the key has in the stretches before.  At most one key runs on
    from one stretch to the next, so the shifts have no more rows than there are stretches.
    """
    within = Window.partitionBy(*keys, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*keys, "_range").agg(*[F.sum(v).alias(n) for n, v in values.items()])
    shifts = parts.select(*keys, "_range", F.struct(*[F.sum(n).over(before).alias(n) for n in values]).alias("_shift"))
    shifts = F.broadcast(shifts.filter(F.col(f"_shift.{next(iter(values))}").isNotNull()))
    summed = ordered.withColumns({n: F.sum(v).over(within) for n, v in values.items()}).join(shifts, [*keys, "_range"], "left")
    return summed.withColumns({n: F.col(n) + F.coalesce(f"_shift.{n}", F.lit(0)) for n in values}).drop("_shift")
