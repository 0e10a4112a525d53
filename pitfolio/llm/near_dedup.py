"""Near duplicates by SuperMinHash signatures, banding, verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged
from pitfolio.llm.components import components
from pitfolio.llm.hashing import mix, shingle_hashes, text_groups

SLOTS = 128
#: Slots in a band: at a similarity of 0.75 two texts share one of the 32 bands but for 5 in a million.
BAND = 4
#: Agreeing slots that a pair needs before its full sets are compared: over six deviations below 0.75.
LEAST_AGREEING = 64
#: Sets below this size skip that test.
SMALL_SET = 64
#: Buckets up to this size are compared pair by pair where their members are not yet linked.
SMALL_BUCKET = 64
#: Texts of a larger bucket that meet in one task: two blocks.
BLOCK = 400
#: Shingles counted at a time there.
COLUMNS = 4096
EMPTY = np.uint64(2**64 - 1)


def slot_of(hashes: np.ndarray, level: int) -> np.ndarray:
    """The slot that each element visits at ``level``; over all levels an element visits every slot once."""
    key = [((hashes >> np.uint64(8 * k)) & np.uint64(127)).astype(np.int64) for k in range(4)]
    slot = level ^ key[0]
    slot = slot * (2 * key[1] + 1) & 127
    slot ^= slot >> 3
    slot = (slot + key[2]) * (2 * key[3] + 1) & 127
    return slot ^ (slot >> 4)


def signatures(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """SuperMinHash signatures (``texts`` x ``SLOTS``, 16 bits a slot) of sets of element hashes.

    An element visits the slots in an order of its own and leaves rising
    values, so later visits never undercut a filled slot: a set is done as soon
    as all its slots are filled, for long texts after one or two levels.
    """
    best = np.full(texts * SLOTS, EMPTY)
    at = text * SLOTS
    for level in range(SLOTS):
        value = (mix(hashes + np.uint64(level)) >> np.uint64(8)) | np.uint64(level << 56)
        np.minimum.at(best, at + slot_of(hashes, level), value)
        going = (best.reshape(texts, SLOTS) == EMPTY).any(axis=1)[at // SLOTS]
        hashes, at = hashes[going], at[going]
        if not len(hashes):
            break
    return (mix(best) >> np.uint64(48)).astype("<u2").reshape(texts, SLOTS)


def _sketch(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, last, data, offsets in text_groups(batch.column(1)):
                n = last - first
                hashes, text = shingle_hashes(data, offsets, width)
                keys = np.zeros((n, 2), np.uint64)
                np.add.at(keys[:, 0], text, hashes)
                np.add.at(keys[:, 1], text, mix(hashes))
                rows = signatures(hashes, text, n)
                columns = [
                    ids.slice(first, n),
                    pa.array(np.bincount(text, minlength=n)),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([r.tobytes() for r in rows], pa.binary()),
                ]
                yield pa.record_batch(columns, schema=schema)

    return run


def _sets(width: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_groups(batch.column(1)):
                hashes, text = shingle_hashes(data, offsets, width)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=last - first))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(first, last - first), lists], schema=schema)

    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures agree in too few slots."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, SLOTS) for k in (2, 3))
            small = batch.column(4).to_numpy() < SMALL_SET
            batch = batch.filter(pa.array(((a == b).sum(axis=1) >= LEAST_AGREEING) | small))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"])


def _bands(classes: DataFrame) -> DataFrame:
    band = lambda k: F.xxhash64(F.lit(k), F.substring("signature", 2 * BAND * k + 1, 2 * BAND))
    return classes.select("id", F.explode(F.array(*[band(k) for k in range(SLOTS // BAND)])).alias("band"))


def shared_bands(classes: DataFrame) -> DataFrame:
    """``id``, ``band`` and ``members`` of the buckets that hold two or more."""
    bands = _bands(classes)
    counts = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    return staged(bands.join(staged(counts), "band").select("id", "band", "members"))


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's most central one.

    The more neighbours a text has over all its buckets, the nearer it is to the text
    that a group of copies comes from, and the more of the group link to it directly.
    """
    known = shared.groupBy(F.col("id").alias("_id")).agg(F.sum("members").alias("neighbours"))
    central = F.max(F.struct("neighbours", (-F.col("id")).alias("least"))).alias("central")
    leaders = shared.join(known, F.col("id") == F.col("_id")).groupBy("band").agg(central)
    pairs = shared.join(staged(leaders.select("band", (-F.col("central.least")).alias("leader"))), "band")
    return pairs.filter("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))


def similar_pairs(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets share at least ``percent`` of their union."""
    side = lambda end: classes.select(
        F.col("id").alias(end), F.col("signature").alias(f"signature_{end}"), F.col("n_shingles").alias(f"n_{end}")
    )
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    close = (
        pairs.distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .filter(100 * least >= percent * most)
        .select("a", "b", "signature_a", "signature_b", least.alias("n"))
        .mapInArrow(_agreeing, "a long, b long")
    )
    end = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return staged(staged(close).join(end("a"), "a").join(end("b"), "b").filter(100 * shared >= percent * union).select("a", "b"))


def _block_links(percent: int):
    """Similar pairs of different components among the texts of one cell, counted by matrix products."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, roots = rows["id"].to_numpy(), rows["root"].to_numpy()
        sizes = rows["shingles"].str.len().to_numpy()
        _, column, found = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)[found[column] > 1]
        column = (np.cumsum(found > 1) - 1)[column[found[column] > 1]]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            first, last = np.searchsorted(column, (low, low + COLUMNS))
            part = np.zeros((len(ids), COLUMNS), np.float32)
            part[row[first:last], column[first:last] - low] = 1
            shared += part @ part.T
        alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        a, b = np.nonzero(alike & (ids[:, None] < ids[None, :]) & (roots[:, None] != roots[None, :]))
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return run


def open_pairs(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but not yet a component.

    Buckets above ``SMALL_BUCKET`` don't list their pairs.  Their members are dealt into blocks,
    every two blocks meet in a task of bounded size, and only similar pairs come out.
    """
    named = shared.join(roots, F.col("id") == F.col("node"), "left")
    named = staged(named.select("band", "id", "members", F.coalesce("root", "id").alias("root")))
    mixed = named.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    members = staged(named.join(staged(mixed.filter("low < high").select("band")), "band"))
    left = members.filter(F.col("members") <= SMALL_BUCKET).select("band", "id", "root")
    right = left.select("band", F.col("id").alias("b"), F.col("root").alias("root_b"))
    listed = left.join(right, "band").filter("id < b and root <> root_b").select(F.col("id").alias("a"), "b")

    blocks = F.ceil(F.col("members") / BLOCK)
    large = members.filter(F.col("members") > SMALL_BUCKET).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    cells = large.select("band", "id", "root", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cells = cells.select("band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "root")
    met = cells.join(sets, "id").groupBy("band", "x", "y").applyInPandas(_block_links(percent), "a long, b long")
    return listed.unionByName(met)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more on word shingles.

    Documents with equal sets are one class, and only classes are compared.
    In each bucket of the banding all members are compared with the most central one,
    and then with each other where that left them unlinked.  Every link
    is confirmed on the full sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept``.  Null, empty and blank texts have no shingles and
    link to nothing; rows that repeat an id are judged by their own text.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = staged(
        texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, set_key binary, signature binary")
    )
    filled = sketches.filter("n_shingles > 0")
    first = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    classes = staged(
        filled.groupBy("set_key").agg(first).select("set_key", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.signature")
    )
    shared = shared_bands(classes)
    needed = staged(shared.select("id").distinct())
    sets = staged(texts.join(needed, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"))
    links = similar_pairs(leader_pairs(shared), classes, sets, percent)
    more = similar_pairs(open_pairs(shared, components(links), sets, percent), classes, sets, percent)
    roots = components(links.unionByName(more))
    named = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("set_key").alias("_key"), F.coalesce("root", "id").alias("component")
    )
    component: Column = F.coalesce("component", "doc_id")
    return sketches.join(named, F.when(F.col("n_shingles") > 0, F.col("set_key")) == F.col("_key"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
