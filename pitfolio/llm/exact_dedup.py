"""Exact duplicates through a cuckoo-filter index of live digests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import WHITE_SPACE, slices, staged

SLOTS = 4
MAX_MOVES = 200
#: Documents per shard of a new index.
SHARD_DOCS = 20_000
#: One row per live digest; the row without a digest holds the shard's filter.
INDEX_SCHEMA = "shard int, digest binary, keep_id long, keep_chars long, copies long, filter binary"


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four slots, two possible buckets each."""

    def __init__(self, buckets: int, table: bytes | None = None) -> None:
        self.mask = buckets - 1
        self.table = np.frombuffer(table, "<u2").tolist() if table else [0] * (buckets * SLOTS)

    @staticmethod
    def mark(digest: bytes) -> int:
        """The fingerprint, never 0 (an empty slot)."""
        return int.from_bytes(digest[:2], "little") or 1

    def places(self, digest: bytes) -> tuple[int, int]:
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return first, self.other(first, self.mark(digest))

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def slots(self, bucket: int) -> list[int]:
        return self.table[bucket * SLOTS : bucket * SLOTS + SLOTS]

    def __contains__(self, digest: bytes) -> bool:
        mark = self.mark(digest)
        return any(mark in self.slots(bucket) for bucket in self.places(digest))

    def _put(self, bucket: int, mark: int) -> bool:
        slots = self.slots(bucket)
        if 0 not in slots:
            return False
        self.table[bucket * SLOTS + slots.index(0)] = mark
        return True

    def insert(self, digest: bytes) -> bool:
        """False if no slot could be freed: the filter is full and must be rebuilt larger."""
        mark, (first, second) = self.mark(digest), self.places(digest)
        if self._put(first, mark) or self._put(second, mark):
            return True
        bucket = second
        for move in range(MAX_MOVES):
            at = bucket * SLOTS + (mark + move) % SLOTS
            mark, self.table[at] = self.table[at], mark
            bucket = self.other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out one fingerprint of a digest that was inserted."""
        mark = self.mark(digest)
        for bucket in self.places(digest):
            slots = self.slots(bucket)
            if mark in slots:
                self.table[bucket * SLOTS + slots.index(mark)] = 0
                return

    def to_bytes(self) -> bytes:
        return np.array(self.table, "<u2").tobytes()


class LiveDigests:
    """One shard of the index: the filter, and the stored keys that settle its hits."""

    def __init__(self, rows: pd.DataFrame) -> None:
        stored = rows[rows["digest"].notna()]
        self.keys = {
            d: [i, c, n] for d, i, c, n in zip(stored["digest"], stored["keep_id"], stored["keep_chars"], stored["copies"], strict=True)
        }
        table = next(iter(rows["filter"].dropna()), None)
        self.filter = CuckooFilter(len(table) // (2 * SLOTS), table) if table else CuckooFilter(64)

    def _grow(self) -> None:
        """Double the buckets until every stored key fits."""
        buckets = self.filter.mask + 1
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(d) for d in self.keys):
                return

    def add(self, digest: bytes, keep_id: int, chars: int, copies: int) -> None:
        known = self.keys.get(digest) if digest in self.filter else None
        if known is None:
            self.keys[digest] = [keep_id, chars, copies]
            if not self.filter.insert(digest):
                self._grow()
            return
        known[2] += copies
        if (-chars, keep_id) < (-known[1], known[0]):
            known[:2] = keep_id, chars

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.keys.pop(digest, None):
            self.filter.delete(digest)

    def rows(self, shard: int) -> pd.DataFrame:
        keys = [(shard, d, i, c, n, None) for d, (i, c, n) in self.keys.items()]
        return pd.DataFrame(
            [*keys, (shard, None, None, None, None, self.filter.to_bytes())],
            columns=["shard", "digest", "keep_id", "keep_chars", "copies", "filter"],
        )


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, code points of the text, and the SHA-256 of the text without ASCII white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
    )


def empty_index(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], INDEX_SCHEMA)


def update_index(index: DataFrame, arrivals: DataFrame, withdrawn: DataFrame | None = None, shards: int = 64) -> DataFrame:
    """The index after withdrawing digests and then adding documents.

    ``arrivals`` has ``doc_id``, ``chars`` and ``digest``; ``withdrawn`` has
    ``digest``, whose every copy goes (unknown ones change nothing).  Keep
    ``shards`` the same for the life of an index, and large enough that one
    shard's distinct digests fit a task.  Copies are combined in slices before
    they reach their shard, so a text that fills a third of the corpus brings
    a few rows.
    """
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    best = F.min(F.struct((-F.col("chars")).alias("less"), "doc_id"))
    adds = (
        arrivals.groupBy("digest", F.pmod(F.hash("doc_id"), F.lit(slices(arrivals))).alias("slice"))
        .agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
        .select(shard, "digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"), "copies")
    )
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        adds = adds.unionByName(gone.select(shard, "digest"), allowMissingColumns=True)

    def merge(key: tuple, stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        live = LiveDigests(stored)
        going = changes["copies"].isna()
        for digest in changes.loc[going, "digest"]:
            live.remove(digest)
        new = changes[~going]
        columns = [new["digest"], *(new[c].astype("int64") for c in ("keep_id", "keep_chars", "copies"))]
        for row in zip(*columns, strict=True):
            live.add(*row)
        return live.rows(int(key[0]))

    return index.groupBy("shard").cogroup(adds.groupBy("shard")).applyInPandas(merge, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int | None = None) -> DataFrame:
    """Group documents whose texts are equal without their ASCII white space.

    The row with the most code points stays, then the smallest id.  Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``.  Null text counts as empty, and empty texts are equal; rows
    that repeat an id count as copies and are all marked as their id is.  Other
    columns are ignored.  By default, an index shard takes about ``SHARD_DOCS`` documents.
    """
    digests = staged(text_digests(docs, id_col, text_col))
    shards = shards or 1 + digests.count() // SHARD_DOCS
    index = update_index(empty_index(docs), digests, shards=shards)
    groups = index.filter(F.col("digest").isNotNull()).select("digest", "keep_id", "copies")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
