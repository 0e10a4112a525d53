"""Importance resampling against a plain version, on texts made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pitfolio.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def _expected(rows, target, percent):
    found = [(i, *_features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in _features(x)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out = []
    for i, n, features in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        out.append((i, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = {id(r): k + 1 for k, r in enumerate(fit[: percent * len(fit) // 100])}
    return sorted(((r[0], *r[2:], drawn.get(id(r))) for r in out), key=str)


def _rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcÉé9 Z-", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*enumerate([*texts, None, "", "\x00 É", "x" * 5000, "long " * 9000])]


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_equals_plain_version(spark, percent):
    rows, target = _rows(), ["abc cab Éa bac", None, "a b c a b c"]
    schema = "doc_id long, text string, weight int, score string, n_words string, id int, less int, rank int"
    docs = spark.createDataFrame([(i, t, 1, "x", "y", 2, 3, 4) for i, t in rows], schema).repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, target, percent)


def test_repeated_rows_are_drawn_up_to_the_number_wanted(spark):
    docs = spark.createDataFrame([(7, "word " * 30)] * 50 + [(None, None)], "doc_id long, text string")
    found = resampling.resample(docs, docs, 10).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 51


def test_selection_finds_every_place(spark):
    rng = random.Random(9)
    rows = [(rng.randint(-5, 5), rng.randint(0, 3)) for _ in range(60)]
    keys = spark.createDataFrame(rows, "a long, b long")
    assert all(resampling.last_chosen(keys, k, pivots=2) == sorted(rows)[k - 1] for k in (1, 2, 17, 59, 60))


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
