"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitfolio.llm.common import WHITE_SPACE, staged

#: Documents rounded in one task, and residuals combined in one task.
FAN_IN = 20_000
ROUNDED = "source string, bucket long, doc_id long, size long, part double, twin long"
DONE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Target words of each source (one row per source).

    Sources by name, null last, get the ``weights`` in turn and share all
    words by them.  A target stops at ``most_copies`` times its source's
    size; the excess is shared anew by weight until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    ranked = sources.withColumn("weight", ratio).withColumn("cap", most_copies * F.col("source_size").cast("double"))
    # Caps bind from the smallest cap / weight on: source k is full if the words that the full ones
    # before it leave, shared by the weights from k on, reach its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    filled = ranked.withColumns(
        {
            "level": (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
            "full_at": F.col("cap") / F.col("weight"),
            "turn": F.row_number().over(order),
        }
    )
    open_level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("turn", "level"))).over(whole)["level"]
    target = F.when(F.col("level") >= F.col("full_at"), F.col("cap")).otherwise(F.col("weight") * open_level)
    return filled.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _draw(seed: int, a: int, b: int) -> float:
    return int.from_bytes(hashlib.blake2b(f"{seed}:{a}:{b}".encode(), digest_size=7).digest(), "big") / 2**56


def pivot(sizes: list[int], parts: list[float], ids: list[int], seed: int) -> int | None:
    """Round ``parts`` in place to 0 or 1, all but one at most; returns that one's place.

    Two fractional parts trade mass, weighted by size, until one is integral.
    The sum of size times part stays as it is, and so does each part's expectation.
    """
    held = None
    for k, part in enumerate(parts):
        if part <= DONE or part >= 1 - DONE:
            parts[k] = round(part)
            continue
        if held is None:
            held = k
            continue
        a, b = sizes[held], sizes[k]
        x, y = parts[held], part
        up = min((1 - x) * a, y * b)
        down = min(x * a, (1 - y) * b)
        move = up if _draw(seed, ids[held], ids[k]) * (up + down) < down else -down
        x, y = x + move / a, y - move / b
        whole = [not DONE < v < 1 - DONE for v in (x, y)]
        parts[held], parts[k] = (round(v) if w else v for v, w in zip((x, y), whole, strict=True))
        held = None if all(whole) else k if whole[0] else held
    return held


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, words (``size``) and a number of the row (``twin``) that tells repeated ids apart."""
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE), lambda w: w != "")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.size(words).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("twin"),
    )


def copy_counts(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Whole copies of each document so that every source's words come near its target.

    Each task rounds up to about ``FAN_IN`` documents of one source and leaves one
    fractional document; these residuals are combined level by level until a
    source has one, which is rounded at random.
    """
    wanted = sizes.join(
        targets.select(F.col("source").alias("_source"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = wanted.withColumn("whole", F.floor(ratio + DONE)).withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    buckets = max(1, -(-sizes.count() // FAN_IN))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    level = wanted.filter("size > 0 and part > 0").select("source", bucket.alias("bucket"), "doc_id", "size", "part", "twin")

    def settle(last: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "doc_id", "twin"], ascending=[False, True, True], ignore_index=True)
            parts = rows["part"].tolist()
            left = pivot(rows["size"].tolist(), parts, rows["doc_id"].tolist(), seed)
            if last and left is not None:
                parts[left] = float(_draw(seed, rows["doc_id"][left], -1) < parts[left])
            return rows.assign(part=parts)

        return run

    settled = None
    while True:
        rounded = staged(level.groupBy("source", "bucket").applyInPandas(settle(buckets == 1), ROUNDED))
        done = rounded.filter("part = 0 or part = 1")
        settled = done if settled is None else settled.unionByName(done)
        if buckets == 1:
            break
        buckets = -(-buckets // FAN_IN)
        level = rounded.filter("part > 0 and part < 1").withColumn("bucket", F.pmod(F.col("bucket"), F.lit(buckets)))
    chosen = settled.filter("part = 1").select(F.col("twin").alias("_twin"), F.lit(1).alias("one"))
    return wanted.join(chosen, F.col("twin") == F.col("_twin"), "left").select(
        "doc_id", "twin", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("one", F.lit(0))).alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns one row per input row: ``doc_id``, ``twin``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``most_copies``).  A source's
    copies hold its target's words up to one document.  Null text has no words; a
    null source is the last source; empty documents get the whole copies of
    their source.  The draws depend on ids and sizes only, so reruns agree.
    """
    sizes = staged(document_sizes(docs, id_col, text_col, source_col))
    return copy_counts(sizes, source_targets(sizes, weights, most_copies), seed)
