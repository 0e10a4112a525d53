"""Packing tokenised documents into fixed-length sequences, best fit decreasing."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged, with_positions

END_OF_TEXT = 2
#: Unicode white space, as the tokenizer's own split pattern has it.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
#: The tokenizer never merges across these borders: a run of white space gives its last space to the word after it.
CHUNK = re.compile(rf"\x20?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: How the vocabulary splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length int, first long, last long, sequence long, each long, offset long"


class ChunkIds(dict):
    """Ids of chunks of text as little-endian bytes; the first ``most`` chunks seen are remembered.

    The rank file has no added tokens such as ``<|endoftext|>``, which stand for one id
    wherever a text holds them.  They come from the JSON file of the same name.
    """

    def __init__(self, ranks_path: str, most: int = 100_000) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        self.added = {token: number.to_bytes(4, "little") for token, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.border = re.compile(f"({'|'.join(longest_first)})") if added else None
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encoding.encode_to_numpy(chunk, disallowed_special=()).astype("<u4").tobytes()
        if len(self) < self.most and len(chunk) < 50:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.border.split(text) if self.border else [text]
        ids = [self[chunk] for chunk in CHUNK.findall(parts[0])]
        for token, part in zip(parts[1::2], parts[2::2], strict=True):
            ids += [self.added[token], *(self[chunk] for chunk in CHUNK.findall(part))]
        return b"".join(ids)


@functools.cache
def chunk_ids(ranks_path: str) -> ChunkIds:
    """One memory per Python worker, shared by the tasks that it runs."""
    return ChunkIds(ranks_path)


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, checksum) of pieces of ``capacity`` ids; only the first may be shorter."""
    total = len(ids) // 4
    start, stop = 0, (total - 1) % capacity + 1
    while start < total:
        yield start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])
        start, stop = stop, stop + capacity


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with the end-of-text id, and cut what is longer than ``capacity``."""
    end = END_OF_TEXT.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = chunk_ids(ranks_path)
        for batch in batches:
            rows = [
                (doc_id, k, *piece)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for k, piece in enumerate(cut(chunks.encode(text) + end, capacity))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return narrow.mapInPandas(run, PIECES)


class Capacities:
    """Segment tree over remaining capacities: the tightest one that still has open sequences."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, capacity: int, count: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += count
            node //= 2

    def tightest(self, least: int) -> int | None:
        """Smallest capacity of at least ``least`` with an open sequence."""
        node = least + self.leaves
        while not self.open[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces of each length.

    Pieces of one length are interchangeable and so are sequences with equal room,
    so runs of them are placed at once and the work depends on the number of
    lengths, not of pieces.  Each row places the pieces numbered ``first`` to
    ``last`` (exclusive) of a length: ``each`` to a sequence, from ``sequence``
    on, starting at ``offset``.
    """
    plan, new = [], 0
    tree = Capacities(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            runs[room].append((first, count))
            tree.add(room, count)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room, fit = capacity, capacity // length
                run = (new, -(-(total - placed) // fit))
                new += run[1]
            else:
                run, fit = runs[room].pop(), room // length
                tree.add(room, -run[1])
            first, count = run
            full, rest = divmod(min(total - placed, count * fit), fit)
            took = full * fit + rest
            plan.append((length, placed, placed + took, first, fit, capacity - room))
            keep(room - fit * length, first, full)
            if rest:
                keep(room - rest * length, first + full, 1)
            keep(room, first + full + bool(rest), count - full - bool(rest))
            placed += took
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` ids.

    Only the number of pieces of each length (at most ``capacity`` numbers)
    reaches the driver, and the plan made from it goes back to the tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN).withColumnRenamed("length", "_length")
    numbered = with_positions(pieces, "length", ["doc_id", "piece", "copy"], "_number")
    at = F.col("_number") - F.col("first")
    return (
        numbered.join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("last")),
        )
        .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("each")))
        .withColumn("offset", F.col("offset") + at % F.col("each") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as best fit decreasing gives.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Null or empty text is one piece
    that holds only the end-of-text id.  Repeated rows are packed once each.  Other
    columns are ignored.  ``ranks_path`` defaults to the byte-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names; its JSON file must lie beside it.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, path, capacity, id_col, text_col)
    return pack_pieces(staged(pieces.withColumn("copy", F.monotonically_increasing_id())), capacity)
