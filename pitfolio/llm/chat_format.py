"""Conversations as training text that reads back exactly as it was said."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import let

#: Marks around the text of each role; any other role is written out before its text.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER, SAYS, OTHER_END = "[ROLE]", "[SAYS]", "[/ROLE]"
#: The role that a model learns to speak.
LEARNED = "assistant"

_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\]"
#: A mark without its first character, which backslashes may part from the rest.
_REST = r"(/?INST\]|/?ROLE\]|SAYS\]|/?s>)"


def escape(text: Column) -> Column:
    """Put one more backslash into everything that is a mark or an escaped mark; other text stays as it is."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take out the backslash that :func:`escape` put in."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, "$1$2$3")


def render(turns: Column) -> Column:
    """The training text of ``turns`` (``role``, ``text``) in pieces (``text``, ``loss``); the model learns those with ``loss``."""

    def piece(text: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))

    def one(turn: Column) -> Column:
        pieces = F.array(piece(F.concat(F.lit(OTHER), turn["role"], F.lit(SAYS))), piece(turn["text"]), piece(OTHER_END))
        for role, (start, end) in MARKS.items():
            pieces = F.when(turn["role"] == role, F.array(piece(start), piece(turn["text"], role == LEARNED), piece(end))).otherwise(pieces)
        return pieces

    return F.flatten(F.transform(turns, one))


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a training text: from each opening mark to the first closing mark of its kind."""
    turn = lambda role, text: F.struct(role.alias("role"), unescape(text).alias("text"))

    def inside(found: Column, start: str, end: str) -> Column:
        return F.substring(found, F.lit(len(start) + 1), F.length(found) - len(start) - len(end))

    def one(found: Column) -> Column:
        body = inside(found, OTHER, OTHER_END)
        role = F.substring_index(body, SAYS, 1)
        read = turn(unescape(role), F.substring(body, F.length(role) + len(SAYS) + 1, F.length(body)))
        for name, (start, end) in MARKS.items():
            read = F.when(F.startswith(found, F.lit(start)), turn(F.lit(name), inside(found, start, end))).otherwise(read)
        return read

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), one)


def joined(pieces: Column) -> Column:
    """The pieces as one text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def round_trip(turns: Column, escapes: int = 1) -> Column:
    """Render ``turns``, read the text back, and escape what conflicts with the marks until both are identical.

    One escape is enough for these marks, since no mark is left in an escaped text; a conversation
    that still reads differently after ``escapes`` of them is an error.
    """

    def attempt(written: Column, left: int) -> Column:
        def checked(pieces: Column) -> Column:
            if left:
                masked = F.transform(written, lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
                again = attempt(masked, left - 1)
            else:
                again = F.raise_error(F.lit("a conversation does not read back as it was said")).cast("array<struct<text:string,loss:boolean>>")
            return F.when(parse(joined(pieces)) == turns, pieces).otherwise(again)

        return let(render(written), checked)

    return attempt(turns, escapes)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``, which joined are its training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by ``turn``, null first, then by role and text; null
    role or text counts as empty; repeated rows are turns of their own; rows without a ``conv_id`` are one
    conversation.  A conversation must fit one row.  Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    chats = chats.select("conv_id", F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("said"))
    return chats.select("conv_id", round_trip(F.col("said")).alias("pieces"))
