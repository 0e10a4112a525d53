"""Places of the elements of a linked list that is spread over many tasks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged

#: Links that one task walks in the end.
WALKED = 100_000


def _walk(links: pd.DataFrame) -> pd.DataFrame:
    """Places of all elements of a short list, from its first one on."""
    after = dict(zip(links["item"].tolist(), zip(links["next"].tolist(), links["steps"].tolist(), strict=True), strict=True))
    item = (set(after) - {n for n, _ in after.values()}).pop()
    places, place = [], 0
    while item in after:
        places.append((item, place))
        item, steps = after[item]
        place += steps
    return pd.DataFrame([*places, (item, place)], columns=["item", "place"])


def list_places(links: DataFrame, walked: int = WALKED) -> DataFrame:
    """``item`` and ``place`` (from 0) of every element of one linked list.

    ``links`` has ``item`` and ``next``, one row for each element but the last.  Every round
    flips a coin per element and takes out those with heads whose next one has tails, about a quarter; no two of
    them are neighbours, so one join closes all gaps.  When few enough are left for one
    task to walk, the others get their places back from the element that came next, in reverse.
    """
    links = staged(links.select("item", "next", F.lit(1).cast("long").alias("steps")))
    taken_out, turn = [], 0
    while links.count() > walked:
        heads = lambda item: F.xxhash64(item, F.lit(turn)) % 2 == 0
        out: Column = heads("item") & ~heads("next")
        gone = links.filter(out)
        gap = gone.select(F.col("item").alias("_item"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
        closed = links.filter(~out).join(gap, F.col("next") == F.col("_item"), "left")
        links = staged(
            closed.select("item", F.coalesce("_next", "next").alias("next"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
        )
        taken_out.append(gone)
        turn += 1
    places = staged(links.groupBy(F.lit("all")).applyInPandas(_walk, "item long, place long"))
    for gone in reversed(taken_out):
        known = places.select(F.col("item").alias("_item"), "place")
        found = gone.join(known, F.col("next") == F.col("_item")).select("item", (F.col("place") - F.col("steps")).alias("place"))
        places = places.unionByName(staged(found))
    return places
