"""Spans of regular-expression matches as column expressions (no Python in the tasks)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitfolio.llm.common import let

SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,stop:int,value:string>>"
#: Elements that a running total takes at a time.
BLOCK = 512


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each of ``items``, from ``first`` on: ``step`` takes the state before and the item.

    An array grows by being copied, so states are gathered in blocks, and the blocks are joined once.
    """
    last = lambda array: F.element_at(array, -1)
    drop_first = lambda array: F.slice(array, 2, F.greatest(F.size(array) - 1, F.lit(0)))

    def add(states: Column, i: Column) -> Column:
        return F.concat(states, F.array(step(last(states), F.get(items, i))))

    def add_block(blocks: Column, low: Column) -> Column:
        inside = F.sequence(low, F.least(low + BLOCK, F.size(items)) - 1)
        return F.concat(blocks, F.array(F.aggregate(inside, F.array(last(last(blocks))), add, drop_first)))

    lows = F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK))
    states = F.aggregate(lows, F.array(F.array(first)), add_block, lambda blocks: drop_first(F.flatten(blocks)))
    return F.when(F.size(items) > 0, states).otherwise(drop_first(F.array(first)))


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    keep: Callable[[Column], Column],
    value: Callable[[Column], Column] = lambda match: match,
    holds: str = "",
    context: int = 0,
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``keep``.

    Offsets count code points, the end is exclusive.  A match that fails is
    dropped and not retried from a later start.  ``rank`` orders kinds that
    start at the same place; ``value`` derives what the span stores; with ``context``, it stores
    as many characters before the match instead; texts without the literal ``holds`` are passed over.
    The lengths of the gaps between matches give the offsets.
    """
    none = F.array().cast(SPAN_TYPE)

    def place(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        pieces = F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))
        pieces = F.filter(pieces, lambda p: p["match"].isNotNull())

        def step(seen: Column, piece: Column) -> Column:
            start = seen["stop"] + F.length(piece["gap"])
            before = F.concat(seen["last"], piece["gap"]) if context else F.lit("")
            last = F.concat(before, piece["match"]) if context else F.lit("")
            return F.struct(
                start.alias("start"), (start + F.length(piece["match"])).alias("stop"),
                F.right(before, F.lit(context)).alias("before"), F.right(last, F.lit(context)).alias("last"),
            )

        empty = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("before"), F.lit("").alias("last"))

        def span(piece: Column, at: Column) -> Column:
            stored = at["before"] if context else value(piece["match"])
            found = F.struct(
                at["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), at["stop"].alias("stop"), stored.alias("value")
            )
            return F.when(keep(piece["match"]), found)

        return let(pieces, lambda p: F.filter(F.zip_with(p, running(p, empty, step), span), lambda s: s.isNotNull()))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(
        F.when(F.contains(text, F.lit(holds)), matches).otherwise(F.array().cast("array<string>")),
        lambda matches: F.when(F.size(matches) > 0, place(matches)).otherwise(none),
    )


def outside(spans: Column, rank: int, others: Column) -> Column:
    """Those of ``spans``, all of one ``rank``, that overlap none of ``others``, which have lower ranks."""

    def apart(every: Column) -> Column:
        reach = running(every, F.lit(0), lambda far, s: F.when(s["rank"] < rank, F.greatest(far, s["stop"])).otherwise(far))
        both = F.zip_with(every, reach, lambda s, far: F.struct(s.alias("span"), far.alias("far")))

        def alone(both: Column) -> Column:
            def clear(one: Column, i: Column) -> Column:
                after = F.get(both, i + 1)["span"]
                met = F.coalesce((after["rank"] < rank) & (after["start"] < one["span"]["stop"]), F.lit(False))
                return (one["span"]["rank"] == rank) & (one["far"] <= one["span"]["start"]) & ~met

            return F.transform(F.filter(both, clear), lambda b: b["span"])

        return let(both, alone)

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(F.array_sort(F.concat(others, spans)), apart)).otherwise(spans)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, in the array's order."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind (long)."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
