"""Draw documents that resemble a target text, by importance weights and a distributed quickselect."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.checksums import phrase_checksums, stretch_states
from pitfolio.llm.common import in_order, running_sums, staged
from pitfolio.llm.hashing import LOWER, text_groups

BUCKETS = 10_000
#: Longest run of words that is a feature.
PHRASE = 3
#: Random keys that split the open rows in each round of the selection.
PIVOTS = 12
#: ASCII letters (lower case) and digits, and all bytes of other characters, belong to words.
IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])


def phrase_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to 3 words, and the words of each text.

    A-Z count as a-z.  Runs never cross texts.
    """
    data = LOWER[data]
    word = IN_WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = word[1:] != word[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, stops = bounds[:-1], bounds[1:]
    inside = word[starts] if len(starts) else np.zeros(0, bool)
    starts, stops = starts[inside], stops[inside]
    text = np.searchsorted(offsets, starts, "right") - 1
    sums = phrase_checksums(stretch_states(data, starts, stops), stops - starts, PHRASE)
    whole = [text[: len(s)] == text[n : n + len(s)] for n, s in enumerate(sums)]
    buckets = np.concatenate([s[w] % BUCKETS for s, w in zip(sums, whole, strict=True)])
    texts = np.concatenate([text[: len(s)][w] for s, w in zip(sums, whole, strict=True)])
    return buckets, texts, np.bincount(text, minlength=len(offsets) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of one task's texts by bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_groups(batch.column(0)):
            total += np.bincount(phrase_buckets(data, offsets)[0], minlength=BUCKETS)
    full = np.flatnonzero(total)
    yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts (one string column without nulls) in each of the buckets."""
    rows = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a feature of each bucket is in the target, as thousandths of a natural logarithm."""
    whole, wanted = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in pairs], np.int64)


def _weigh(gains: np.ndarray):
    names = ["doc_id", "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_groups(batch.column(1)):
                buckets, text, words = phrase_buckets(data, offsets)
                features = np.bincount(text, minlength=last - first)
                # Sums stay far below 2**53, so they are exact.
                weights = np.bincount(text, gains[buckets], last - first).astype(np.int64)
                columns = [batch.column(0).slice(first, last - first), *map(pa.array, (words, features, weights))]
                yield pa.record_batch(columns, names=names)

    return run


def last_chosen(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple | None:
    """The ``k``-th smallest row of ``keys`` (numbers without nulls), or None for ``k`` = 0.

    Each round draws random rows among those still open, counts exactly how many rows lie before, at and
    after each, and goes on between the two that enclose the ``k``-th.
    """
    if k == 0:
        return None
    key = F.struct(*keys.columns)
    value = lambda row: F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, keys.schema.fields, strict=True)])
    open_rows, turn = keys, 0
    while True:
        drawn = open_rows.orderBy(F.xxhash64(*keys.columns, F.lit(turn)), *keys.columns).limit(pivots).collect()
        drawn = sorted({tuple(r) for r in drawn})
        counts = [F.count_if(test(key, value(p))) for p in drawn for test in (Column.__lt__, Column.__le__)]
        found = open_rows.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
        low, high = None, None
        for i, pivot in enumerate(drawn):
            before, upto = found[2 * i], found[2 * i + 1]
            if before < k <= upto:
                return pivot
            if upto < k:
                low, passed = pivot, upto
            elif high is None:
                high = pivot
        if low is not None:
            open_rows, k = open_rows.filter(key > value(low)), k - passed
        if high is not None:
            open_rows = open_rows.filter(key < value(high))
        turn += 1


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents at random, the likelier the more they resemble the ``target`` texts.

    Features are all runs of one to three words, hashed into buckets.  A document's ``weight`` sums over its
    features how much likelier their buckets are in the target than in ``docs``.  Adding Gumbel noise from a
    hash of ``seed`` and id and taking the highest scores draws without replacement in proportion to the weights.
    Only documents of ``least_words`` words or more take part.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null if not
    drawn); equal scores go by id.  Null text has no words; a null id counts as an empty one and ranks
    first among equals; rows that repeat an id take part each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = bucket_counts(docs.select(text.alias("text")))
    gains = bucket_gains(source, bucket_counts(target.select(text.alias("text"))))
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        _weigh(gains), "doc_id long, n_words long, n_features long, weight long"
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(chance))).cast("long")
    scored = staged(weighed.withColumn("score", F.col("weight") + noise))

    fit = F.col("n_words") >= least_words
    order = [(-F.col("score")).alias("less"), F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.col("n_features"), F.col("weight")]
    k = percent * scored.filter(fit).count() // 100
    last = last_chosen(scored.filter(fit).select(*order), k)
    if last is None:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    edge = F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(last, ("less", "id", "n_features", "weight"), strict=True)])
    drawn = fit & (F.struct(*order) <= edge)
    # Equal rows at the edge are all sorted; those past the number wanted are not drawn after all.
    ranked = running_sums(in_order(scored.filter(drawn).select("*", *order[:2]), "less", "id", "n_features", "weight"), [], rank=F.lit(1))
    rank = F.when(F.col("rank") <= k, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
