"""The trie of shared conversation beginnings, measured by an Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import in_order, running_sums, staged, with_positions
from pitfolio.llm.ranking import WALKED, list_places

#: Ids that are joined into one string before it is hashed.
CHUNK = 4096


def _enter(node: str) -> Column:
    return 2 * F.col(node)


def _leave(node: str) -> Column:
    return 2 * F.col(node) + 1


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, ``chars``, and hashes of the turns up to it (``path``) and before it (``above``).

    A path's hash is the sum of 96-bit hashes of its turns and their places.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("wide"), F.hash(text, role).alias("short"), F.length(text).cast("long").alias("chars"),
    )
    ordered = in_order(narrow, "conv_id", "turn", "role", "wide", "short")
    placed = running_sums(ordered, ["conv_id"], depth=F.lit(1))
    short = F.hash("depth", "short").cast("long") + 2**31
    mark = F.xxhash64("depth", "wide").cast("decimal(38,0)") * F.lit(2**32).cast("decimal(10,0)") + short.cast("decimal(10,0)")
    summed = running_sums(placed.withColumn("mark", mark.cast("decimal(38,0)")), ["conv_id"], path=F.col("mark"))
    above = (F.col("path") - F.col("mark")).cast("decimal(38,0)").alias("above")
    return staged(summed.select("conv_id", "depth", "chars", F.col("path").cast("decimal(38,0)").alias("path"), above))


def euler_tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The tour through the tree as a linked list (``item``, ``next``) of one entry and one exit per node.

    ``nodes`` has ``node``; ``children`` has ``node``, ``parent`` and its ``place`` among its siblings.
    """
    later = children.select(F.col("parent").alias("_parent"), (F.col("place") - 1).alias("_place"), F.col("node").alias("sibling"))
    beside = children.join(later, (F.col("parent") == F.col("_parent")) & (F.col("place") == F.col("_place")), "left")
    inner = children.select(F.col("parent").alias("node")).distinct()
    return (
        children.filter("place = 0")
        .select(_enter("parent").alias("item"), _enter("node").alias("next"))
        .unionByName(nodes.join(inner, "node", "left_anti").select(_enter("node").alias("item"), _leave("node").alias("next")))
        .unionByName(beside.select(_leave("node").alias("item"), F.coalesce(_enter("sibling"), _leave("parent")).alias("next")))
    )


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, walked: int = WALKED) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversation beginnings, and the node where each conversation ends.

    A node is a distinct sequence of the first turns (role and text); the root is the empty one.
    Conversations that start with it are its members.  ``turns`` has ``conv_id``, ``turn``, ``role`` and
    ``text``; ``members`` (``conv_id``) names further conversations, such as those without turns.

    Returns ``(nodes, ends)``.  ``nodes``: ``node``, ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, itself included) and ``saved_tokens``, the
    characters below that other members repeat.  ``ends``: ``conv_id`` and ``node``.

    Turns go by ``turn``, null first, and rows of one turn by role and then by text hash.  Null role or text
    counts as empty, repeated rows are turns of their own, and rows without a ``conv_id`` are
    left out.  No conversations, no nodes.  Other columns are ignored.
    """
    paths = beginnings(turns)
    every = paths.select("conv_id")
    every = staged((every if members is None else every.unionByName(members.select(F.col("conv_id").cast("long")))).filter("conv_id is not null").distinct())
    zero = F.lit(0).cast("decimal(38,0)")
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), zero.alias("path"), "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"), zero.alias("above"))
    shared = paths.groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.min("above").alias("above")
    )
    nodes = staged(shared.unionByName(root).withColumn("node", F.monotonically_increasing_id()))

    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("_depth"), F.col("path").alias("_path")
    )
    below = nodes.filter("depth > 0").join(parents, (F.col("depth") == F.col("_depth")) & (F.col("above") == F.col("_path")))
    below = staged(below.select("node", "parent", "parent_conv_id"))
    children = staged(with_positions(below.select("node", "parent"), "parent", ["node"], "place"))
    places = list_places(euler_tour(nodes, children), walked)

    counts = children.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    measured = nodes.join(counts, "node", "left").join(below.drop("parent"), "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    measured = staged(measured)
    # A node counts where the tour enters it; what lies below it is counted between its entry and its exit.
    entries = measured.select(_enter("node").alias("item"), "leaf", "saved")
    arcs = places.join(entries, "item", "left").select("item", "place", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")])
    summed = running_sums(in_order(arcs, "place"), [], leaves=F.col("leaf"), savings=F.col("saved"))
    between = lambda total, own: F.max(total) - F.min(total) + F.max(own)
    subtrees = summed.groupBy(F.shiftright("item", 1).alias("node")).agg(
        between("leaves", "leaf").alias("n_leaves"), between("savings", "saved").alias("saved_tokens")
    )

    last = paths.groupBy(F.col("conv_id").alias("_conv")).agg(F.max(F.struct("depth", "path")).alias("last"))
    last = every.join(last, F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.path", zero).alias("path")
    )
    ends = staged(last).join(nodes.select("depth", "path", "node"), ["depth", "path"]).select("conv_id", "node")
    return measured.drop("leaf", "saved").join(subtrees, "node"), ends


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's chunks, which arrive in order; only the running hash is held."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].tolist(), batch["ids"], strict=True):
            if key == node:
                running.update(b"," + ids.encode())
                continue
            if running:
                done.append((node, running.hexdigest()))
            node, running = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if running:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the hash of the ids that end there, ascending and comma-joined.

    Very many conversations may end at one node, so their ids are joined in chunks that follow each other.
    """
    chunk = F.floor(F.col("conv_id") / CHUNK).alias("chunk")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    chunks = ends.groupBy("node", chunk).agg(ids)
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").mapInPandas(_hash_lists, "node long, ends_sha256 string")
