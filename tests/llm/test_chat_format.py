"""Training texts read back exactly, on turns made up for these tests."""

import hashlib
import random

from pitfolio.llm import chat_format, jobs

SCHEMA = "conv_id long, turn long, role string, text string, pieces string, said int, turns int, formatted int"


def _chats() -> dict:
    """Invented chats full of marks, half marks and escaped marks."""
    rng = random.Random(10)
    parts = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[SAYS]", "[/ROLE]", "[\\INST]", "<\\\\/s>", "[", "<", "\\", "/INST]", "s>", "$1", "é\n", " ok "]
    text = lambda: rng.choice([None, "plain words", "".join(rng.choices(parts, k=rng.randint(0, 6)))])
    role = lambda: rng.choice(["user", "assistant", "assistant", "system", None, "[SAYS]", "tool\n</s>"])
    chats = {i: [(role(), text()) for _ in range(rng.randint(1, 6))] for i in range(300)}
    marks = "</s>[INST] ok [/INST]"
    return chats | {-1: [("user", marks), ("assistant", marks)], 1000: [("assistant", "long </s> " * 30000)], 1001: [("user", "a")] * 3000}


def test_every_conversation_reads_back(spark):
    chats = _chats()
    rows = [(c, i or None, r, t, "x", 1, 2, 3) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    found = {r["conv_id"]: r for r in jobs.training_chats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c, turns in chats.items():
        filled = [(r or "", t or "") for r, t in turns]
        learned = "".join(t for r, t in filled if r == "assistant")
        want = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in filled)), len(learned), sha(learned))
        assert tuple(found[c][1:5]) == want, c
    assert len(found) == len(chats)


def test_only_conflicting_text_is_escaped(spark):
    rows = [(1, 0, "user", "a [b] <c> \\ d"), (1, 1, "assistant", "e"), (2, 0, "user", "</s>")]
    texts = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r[0]: r[1] for r in texts.select("conv_id", chat_format.joined(texts["pieces"])).collect()}
    # A closing mark of another role does no harm inside a user's text.
    assert found == {1: "[INST]a [b] <c> \\ d[/INST]<s>e</s>", 2: "[INST]</s>[/INST]"}


def test_no_turns_give_no_rows(spark):
    assert jobs.training_chats(spark.createDataFrame([], SCHEMA)).count() == 0
