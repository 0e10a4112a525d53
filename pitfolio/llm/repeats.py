"""Text that repeats anywhere in a corpus, found by a depth-limited radix sort of its suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged
from pitfolio.llm.hashing import BYTE_VALUES, Rolling, mix, text_groups

#: Bytes of the first digit; every window holds one that all its copies agree on.
FIRST_DIGIT = 100
#: Window starts that the second pass judges together.
CELL = 16
#: Window starts of a very long text that are computed at a time.
STRETCH = 1 << 22
RUNS = "uid long, low int, high int, at int, core long, whole long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """All windows of ``length`` bytes, as runs that share their least digit.

    The digit with the least hash (the first of equals) depends on a window's
    content alone, so equal windows have it at the same place.  Returns
    per run: ``text``, the first and last window start (``low``, ``high``), the
    digit's place (``at``), its hash (``core``) and the hash of the run's bytes (``whole``).
    """
    width = length - FIRST_DIGIT + 1
    rolling = Rolling(BYTE_VALUES[data])
    digits = rolling.every(FIRST_DIGIT)
    if len(digits) < width:
        return {k: np.zeros(0, np.int64) for k in ("text", "low", "high", "at", "core", "whole")}
    place = np.uint64((1 << 24) - 1)
    least = sliding_least((digits & ~place) | np.arange(len(digits), dtype=np.uint64), width)
    at = (least & place).astype(np.int64)
    room = np.zeros(len(data) + 1, np.int32)
    fits = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(room, offsets[fits], 1)
    np.add.at(room, offsets[fits + 1] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(room)[: len(at)])
    at = at[start]
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
    low, at = start[new], at[new]
    high = start[np.concatenate([new[1:] - 1, [len(start) - 1]])] if len(new) else low
    text = np.searchsorted(offsets, low, "right") - 1
    shape = ((at - low) * 1024 + high - low).astype(np.uint64)
    base = offsets[text]
    return {
        "text": text,
        "low": low - base,
        "high": high - base,
        "at": at - base,
        "core": digits[at].view(np.int64),
        "whole": mix(rolling.of(low, high + length) + mix(shape)).view(np.int64),
    }


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts as they are, or one very long text in stretches that overlap by a window."""
    if len(data) <= STRETCH:
        yield 0, data, offsets
        return
    for first in range(0, len(data), STRETCH):
        part = data[first : first + STRETCH + length - 1]
        yield first, part, np.array([0, len(part)])


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_groups(batch.column(1)):
                for base, part, part_offsets in _stretches(data, offsets, length):
                    found = window_runs(part, part_offsets, length)
                    columns = [
                        pa.array(uids[first + found["text"]]),
                        *(pa.array((found[k] + base).astype(np.int32)) for k in ("low", "high", "at")),
                        *(pa.array(found[k]) for k in ("core", "whole")),
                    ]
                    yield pa.record_batch(columns, names=["uid", "low", "high", "at", "core", "whole"])

    return run


def _more_than_once(rows: DataFrame, key: str) -> DataFrame:
    return staged(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key))


def radix_pass(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the runs that repeat as a whole, and those that a deeper pass must split.

    A run whose ``core`` (bytes common to all its windows) is unique repeats nowhere and
    leaves.  Of runs that repeat as a whole, one stays in play for open runs with its core.
    """
    alike = staged(rows.join(_more_than_once(rows, "core"), "core"))
    copied = _more_than_once(alike, "whole").withColumn("repeats", F.lit(True))
    marked = staged(alike.join(copied, "whole", "left"))
    found, unsettled = marked.filter("repeats"), marked.filter("repeats is null").drop("repeats", "whole")
    row = F.struct(*unsettled.columns)
    witnesses = found.groupBy("whole").agg(F.min(row).alias("row")).select("row.*")
    witnesses = staged(witnesses).join(staged(unsettled.select("core").distinct()), "core", "left_semi")
    return found.select("uid", "low", "high"), unsettled.unionByName(witnesses)


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``uid``, ``low``, ``high``: runs of starts of windows that also start anywhere else.

    ``texts`` has ``uid`` and ``text``.  Suffixes are told apart by ever longer digits, of 100,
    ``length - 15`` and ``length`` bytes, and only groups that still hold two or more go on.
    """
    rows = staged(texts.select("uid", "text").mapInArrow(_runs(length), RUNS))
    found, unsettled = radix_pass(rows)

    places = unsettled.groupBy("uid").agg(F.collect_set(F.struct("low", "high", "at", "core")).alias("places"))
    data = F.col("text").cast("binary")
    cut = lambda p: p.withField("data", F.substring(data, p["low"] + 1, p["high"] - p["low"] + length))
    cuts = staged(texts.join(places, "uid").select("uid", F.explode(F.transform("places", cut)).alias("p")).select("uid", "p.*"))

    def piece(first: Column, size: Column) -> Column:
        return F.substring("data", first - F.col("start") + 1, size)

    nearest, farthest = F.col("at") - F.col("high"), F.col("at") - F.col("low")
    cells = cuts.select(
        "*", F.explode(F.sequence(F.floor(nearest / CELL).cast("int"), F.floor(farthest / CELL).cast("int"))).alias("cell")
    )
    last = F.col("at") - CELL * F.col("cell")
    cells = cells.select(
        "uid",
        F.col("low").alias("start"),
        "data",
        "at",
        "core",
        "cell",
        F.greatest("low", last - CELL + 1).alias("low"),
        F.least("high", last).alias("high"),
    )
    whole = F.xxhash64("core", F.col("at") - F.col("low"), F.col("high") - F.col("low"), piece(F.col("low"), F.col("high") - F.col("low") + length))
    core = F.xxhash64("core", "cell", piece(last, F.lit(length - CELL + 1)))
    more, unsettled = radix_pass(staged(cells.select("uid", "start", "at", "low", "high", core.alias("core"), whole.alias("whole"))))

    data = cuts.select("uid", F.col("low").alias("start"), "data").distinct()
    single = unsettled.distinct().join(data, ["uid", "start"]).select("*", F.explode(F.sequence("low", "high")).alias("place"))
    window = F.xxhash64("core", F.col("at") - F.col("place"), piece(F.col("place"), F.lit(length)))
    single = staged(single.select("uid", "place", window.alias("window")))
    last_found = single.join(_more_than_once(single, "window"), "window").select("uid", F.col("place").alias("low"), F.col("place").alias("high"))
    return found.unionByName(more).unionByName(last_found)


def _cut_out(length: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_text", pa.binary())]
    )

    def cut(text: bytes, lows: list[int], highs: list[int]) -> tuple[int, bytes]:
        spans, kept, end = 0, [], 0
        for low, high in sorted(zip(lows, highs, strict=True)):
            if low > end or not spans:
                kept.append(text[end:low])
                spans += 1
            end = max(end, high + length)
        return spans, b"".join([*kept, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [t.as_buffer().to_pybytes() for t in part.column(1)]
                cuts = [cut(*row) for row in zip(texts, part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)]
                sizes = [len(t) for t in texts]
                removed = [n - len(kept) for n, (_, kept) in zip(sizes, cuts, strict=True)]
                spans, kept = zip(*cuts, strict=True)
                yield pa.record_batch(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())], schema=schema
                )

    return run


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, matches never cross texts, and all strings are judged on the
    texts as they came, so no copy of a repeated passage stays.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_text`` (binary, as a cut may split a character).  Null text counts as empty.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.withColumn("uid", F.xxhash64("doc_id", "text"))
    spans = repeated_stretches(texts, length).groupBy("uid").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    none = F.array().cast("array<int>")
    joined = texts.join(spans, "uid", "left").select(
        "doc_id", "text", F.coalesce("spans.low", none).alias("lows"), F.coalesce("spans.high", none).alias("highs")
    )
    return joined.mapInArrow(_cut_out(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
