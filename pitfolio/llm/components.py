"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged

LINKS = "node long, root long"


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one task: each node with the smallest node of its tree."""
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["root"].tolist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    tree = [(node, find(node)) for node in list(parent)]
    yield pd.DataFrame([t for t in tree if t[0] != t[1]], columns=["node", "root"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root itself.

    ``links`` has two columns of node numbers.  Each task first joins the links
    it holds.  Then every node's neighbours are tied to its smallest one, larger
    and smaller neighbours in turn, until all components are stars; a node with
    very many links is only ever counted and joined, never gathered.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node <> root")
    links = staged(pairs.mapInPandas(_forest, LINKS))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("least"))
        tied = both.filter("root > node").join(staged(least), F.col("node") == F.col("_node")).select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")
        )
        tied = staged(tied.distinct())
        least = staged(tied.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("least")))
        down = tied.join(least, F.col("node") == F.col("_node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = staged(down.filter("node <> root").union(least.select("_node", "least")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
