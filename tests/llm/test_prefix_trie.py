"""The trie of conversation beginnings against a plain version, on turns made up for these tests."""

import hashlib
import random

import pytest

from pitfolio.llm import jobs, ranking
from pitfolio.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, path int, place int, parent int, item int"


def _conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    """Invented chats that share beginnings, one of them hundreds of times."""
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "é 1", "", None, "long " * 50]))
    chats = [[turn() for _ in range(rng.randint(1, 5))] for _ in range(40)]
    found = {i: chats[i % 40][: rng.randint(1, 5)] for i in range(150)} | {i: chats[3] for i in range(5000, 5300)}
    return found | {9000: []}


def _expected(chats: dict) -> set[tuple]:
    filled = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in chats.items()}
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(filled.items()):
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    rows = set()
    for key, convs in members.items():
        below = [k for k in members if k[: len(key)] == key]
        parents = {k[:-1] for k in members if k}
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = ",".join(str(c) for c in convs if len(filled[c]) == len(key))
        children = sum(len(k) == len(key) + 1 for k in below)
        rows.add((convs[0], len(key), members[key[:-1]][0] if key else None, len(convs), children,
                  sum(k not in parents for k in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("walked", [ranking.WALKED, 10])
def test_trie_equals_plain_version(spark, monkeypatch, walked):
    chats = _conversations()
    rows = [(c, None if i == 0 else i, r, t, "x", 1, 2, 3, 4, 5) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x", 1, 2, 3, 4, 5)], SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    monkeypatch.setattr(jobs.prefix_trie, "prefix_trie", lambda t, m: prefix_trie(t, m, walked))
    assert {tuple(r) for r in jobs.shared_prefixes(frame, ids).collect()} == _expected(chats)


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r["conv_id"], r["depth"], r["n_convs"], r["saved_tokens"]) for r in nodes.collect()} == {(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)}
