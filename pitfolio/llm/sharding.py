"""Shards of even size that keep copies together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitfolio.llm.common import staged, with_positions

#: Bytes of a stored row besides its text.
ROW_BYTES = 16


def document_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``link``, the hash that equal texts share."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )


def wishes(linked: DataFrame, quota: DataFrame) -> DataFrame:
    """Where each split link wants to gather: ``link``, ``to``, ``room``, ``sources``, ``moving``, ``whole``.

    A link asks for the shard that holds most of its rows among those with room for
    all the others, or else for any shard with room for all of it.  A link too large for
    that asks for its fullest shard with any room, and rows of its fuller shards stay.
    """
    held = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("held"))
    load = linked.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
    room = staged(quota.join(load, "shard", "left").select("shard", (F.col("quota") - F.coalesce("load", F.lit(0))).alias("room")))
    cell = F.struct("held", F.xxhash64("link", "shard").alias("tie"), "shard", "room")
    split = held.join(F.broadcast(room), "shard").groupBy("link").agg(F.collect_list(cell).alias("cells"), F.sum("held").alias("rows"))
    every = room.filter("room > 0").agg(F.collect_list(F.struct("shard", "room")).alias("open"))
    fitting = F.array_sort(F.filter("open", lambda s: s["room"] >= F.col("rows")))
    spare = F.get(fitting, F.pmod(F.hash("link"), F.greatest(F.size(fitting), F.lit(1))))
    spare = F.when(spare.isNotNull(), F.struct(F.lit(0).cast("long").alias("held"), F.lit(0).cast("long").alias("tie"), spare["shard"].alias("shard"), spare["room"].alias("room")))
    near = F.array_max(F.filter("cells", lambda c: (c["room"] > 0) & (c["room"] >= F.col("rows") - c["held"])))
    target = split.filter(F.size("cells") > 1).crossJoin(F.broadcast(every)).withColumn("all", F.coalesce(near, spare))
    target = target.withColumn("best", F.coalesce("all", F.array_max(F.filter("cells", lambda c: c["room"] > 0))))
    whole = F.col("all").isNotNull()
    leaving = F.filter("cells", lambda c: (c["shard"] != F.col("best.shard")) & (whole | (c["held"] <= F.col("best.held"))))
    return (
        target.filter("best is not null")
        .select("link", F.col("best.shard").alias("to"), "best.room", whole.alias("whole"), leaving.alias("leaving"))
        .select(
            "link", "to", "room", "whole", F.col("leaving.shard").alias("sources"),
            F.aggregate("leaving", F.lit(0).cast("long"), lambda n, c: n + c["held"]).alias("moving"),
        )
        .filter("moving > 0")
    )


def propagate(linked: DataFrame, quota: DataFrame) -> DataFrame:
    """Move linked rows (``row``, ``link``, ``shard``) towards their neighbours' shards.

    In each round the links ask by :func:`wishes`, and a shard takes as many rows as its
    quota has room for.  Links that were refused ask again, so a group larger than a
    shard fills whole shards in turn.  Ends when no link has anything to ask for.
    """
    turn = 0
    while True:
        # A running total per target would put one shard's wishes in one task: sum them by hash range first.
        part = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1024)).cast("int")
        wish = staged(wishes(linked, quota).withColumn("part", part))
        if wish.isEmpty():
            return linked
        before = Window.partitionBy("to").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = wish.groupBy("to", "part").agg(F.sum("moving").alias("sum")).select(
            "to", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("ahead")
        )
        inside = Window.partitionBy("to", "part").orderBy("moving", "link")
        left = F.col("room") - F.col("ahead") - F.sum("moving").over(inside) + F.col("moving")
        granted = staged(
            wish.join(parts, ["to", "part"])
            .withColumn("left", left)
            .withColumn("granted", F.when(F.col("left") >= F.col("moving"), F.col("moving")).when(~F.col("whole"), F.col("left")))
            .filter("granted > 0")
            .select("link", "to", "sources", "granted", (F.col("granted") < F.col("moving")).alias("some"))
        )
        asked = F.coalesce(F.array_contains("sources", F.col("shard")), F.lit(False))
        moved = staged(linked.join(granted, "link", "left").withColumn("asked", asked).drop("sources"))
        some = moved.filter("asked and some")
        if not some.isEmpty():
            taken = with_positions(some.select("row", "link", "granted"), "link", ["row"], "number").filter("number < granted")
            moved = moved.join(taken.select("row", F.lit(True).alias("taken")), "row", "left")
            moved = moved.withColumn("asked", F.col("asked") & (~F.col("some") | F.coalesce("taken", F.lit(False))))
        linked = staged(moved.select("row", "link", F.when(F.col("asked"), F.col("to")).otherwise(F.col("shard")).alias("shard")))
        turn += 1


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Equal texts are linked.  Rows start in random shards, linked ones gather
    by :func:`propagate`, and then each shard fills up to its exact quota with
    the rows that have no link or found no room.  A group of copies larger
    than a shard is split.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``
    and ``slot`` (from 0 without gaps in each shard).  Null text has no bytes and equals
    the empty text; repeated rows are copies; other columns are ignored.
    """
    rows = staged(document_links(docs, id_col, text_col))
    total = rows.count()
    quota = docs.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"), (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("quota")
    )
    twice = rows.groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("link")
    start = F.pmod(F.xxhash64("row", F.lit(-1)), F.lit(shards)).cast("int").alias("shard")
    linked = propagate(staged(rows.join(staged(twice), "link", "left_semi").select("row", "link", start)), quota)

    # Linked rows come first in their shard; what exceeds the quota, and all other rows, fill what is left.
    placed = staged(with_positions(linked, "shard", ["link", "row"], "slot"))
    stay = placed.join(F.broadcast(quota), "shard").filter("slot < quota").select("row", "shard", "slot")
    load = stay.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
    upto = F.sum("free").over(Window.orderBy("shard"))
    gaps = (
        quota.join(load, "shard", "left")
        .withColumn("load", F.coalesce("load", F.lit(0)))
        .withColumn("free", F.col("quota") - F.col("load"))
        .select("shard", "load", "free", upto.alias("upto"))
    )
    rest = staged(rows.join(stay, "row", "left_anti").select("row", F.lit(0).alias("all")))
    rest = with_positions(rest, "all", ["row"], "number")
    fills = (F.col("number") < F.col("upto")) & (F.col("number") >= F.col("upto") - F.col("free"))
    filled = rest.join(F.broadcast(gaps), fills).select(
        "row", "shard", (F.col("number") - F.col("upto") + F.col("free") + F.col("load")).alias("slot")
    )
    return rows.join(stay.unionByName(filled), "row").select("doc_id", "size", "text_crc32", "shard", "slot")
