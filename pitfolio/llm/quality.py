"""Quality rules for documents: word and repetition limits, and lines that a whole host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import WHITE_SPACE, let, staged

WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text (its first place included)."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        ),
    )

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = lambda o: F.filter(
            o,
            lambda w, i: F.coalesce(w["h"] == F.get(o, i - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(o, i + 1)["h"], F.lit(False)),
        )
        starts = F.sort_array(F.transform(let(ordered, twice), lambda w: w["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("n")),
            lambda seen: seen["n"],
        )

    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def text_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts of each text and its distinct normalised lines (hash and number of words), in one reading."""
    filled = lambda parts: F.filter(parts, lambda w: w != "")
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    ).select(
        "doc_id",
        "host",
        "_text",
        filled(F.split("_text", WHITE_SPACE)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    normal = lambda line: F.lower(F.trim(F.regexp_replace(line, WHITE_SPACE, " ")))
    entry = lambda line: let(
        normal(line),
        lambda n: F.struct(F.length(n).alias("size"), F.xxhash64(n).alias("hash"), F.size(F.split(n, " ")).alias("words")),
    )
    return split.select(
        "doc_id",
        "host",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all("_text", F.lit("[#*$%&|<>]"), F.lit(0))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.transform("_lines", entry).alias("lines"),
    )


def common_lines(lines: DataFrame, host_docs: DataFrame, share: float, least_docs: int) -> DataFrame:
    """Lines (``host``, ``hash``) found in too many different texts of a host; exact copies count once."""
    spread = (
        lines.groupBy("host", "hash", "body")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("found_in"))
    )
    spread = spread.filter(F.col("found_in") >= least_docs)
    same = spread["host"].eqNullSafe(host_docs["_host"])
    limit = F.greatest(F.lit(float(least_docs)), F.col("_docs") * share)
    return spread.join(host_docs, same).filter(F.col("found_in") > limit).select("host", "hash")


def lines_given_back(marked: DataFrame) -> DataFrame:
    """Words (``_back``) of the common lines that a ``row`` keeps because no other text would.

    Near copies of one document hold nothing but common lines, and all of them
    would go.  So each common line belongs to one text: to one that stays
    without it, if there is any, else to the text with the least hash.
    ``marked`` has the rows that may stay, with their common lines (``own``).
    """
    held = marked.select("row", "host", "body", "poor", F.explode("own").alias("line"))
    owners = held.groupBy("host", "line.hash").agg(F.min(F.struct("poor", "body")).alias("owner")).filter("owner.poor")
    owners = staged(owners.select(F.col("host").alias("_host"), F.col("hash").alias("_hash"), F.col("owner.body").alias("_body")))
    same = (F.col("line.hash") == F.col("_hash")) & F.col("host").eqNullSafe(F.col("_host")) & (F.col("body") == F.col("_body"))
    return held.filter("poor").join(owners, same, "left_semi").groupBy("row").agg(F.sum("line.words").alias("_back"))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    line_share: float = 0.01,
    least_docs: int = 20,
    least_left: float = 0.2,
) -> DataFrame:
    """Measure each document and decide whether it is kept.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated five-word windows.  Otherwise lines that more than ``line_share``
    of a host's documents hold (and more than ``least_docs``) are taken off,
    and a document left with under ``least_left`` of its words is rejected.
    Of near copies that hold only each other's lines, one keeps them and stays.

    Returns one row per input row.  Null text counts as empty and fails; a null
    host is a host of its own; rows that repeat an id are judged each by its
    own text.  Other columns are ignored.
    """
    found = staged(text_measures(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()))
    body = F.xxhash64("lines").alias("body")
    lines = found.select("host", body, F.explode("lines.hash").alias("hash"))
    host_docs = found.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("_docs"))
    common = common_lines(lines, host_docs, line_share, least_docs).select(F.col("host").alias("_host"), F.col("hash").alias("_hash"))
    common = staged(common)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    least = least_left * F.col("n_words")
    every = found.select("row", "host", body, "n_words", failed.alias("failed"), F.explode("lines").alias("line"))
    marked = staged(
        every.join(common, (F.col("line.hash") == F.col("_hash")) & F.col("host").eqNullSafe(F.col("_host")), "left_semi")
        .groupBy("row", "host", "body", "n_words", "failed")
        .agg(F.sum("line.words").alias("_taken"), F.collect_list(F.struct("line.hash", "line.words")).alias("own"))
        .withColumn("poor", F.col("n_words") - F.col("_taken") < least)
    )
    left = F.col("n_words") - F.coalesce("_taken", F.lit(0)) + F.coalesce("_back", F.lit(0))
    return (
        found.drop("lines", "host")
        .join(marked.select("row", "_taken"), "row", "left")
        .join(lines_given_back(marked.filter("not failed")), "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("words_left", left)
        .withColumn("kept", ~failed & (left >= least))
        .drop("row", "_taken", "_back")
    )
