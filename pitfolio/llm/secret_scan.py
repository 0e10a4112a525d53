"""Secrets in text, judged by how widely each value is copied across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.common import staged
from pitfolio.llm.spans import count_kind, find_spans, outside, written

#: A key word, a colon or equals sign, and the value (group 2).
ASSIGNED = (
    r"""(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
#: Cloud access key ids: the prefix and at least 14 more characters.
ACCESS = r"AKIA[A-Z0-9]{14,}+"
#: Lower-case hexadecimal runs of 16 characters or more.
HEX = r"[0-9a-f]{16,}+"
#: Runs that may be keys of any other vendor; see :func:`_opaque`.
OPAQUE = r"[A-Za-z0-9_-]{24,}+"


def _opaque(match: Column) -> Column:
    """Upper case, lower case and at least four digits: not a word, a heading or a plain number."""
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("(?:[0-9][^0-9]*){4}")


def base_spans(text: Column) -> Column:
    """Assigned values, access key ids and hexadecimal runs, by start and then in this order."""
    assigned = lambda m: F.regexp_extract(m, ASSIGNED, 2)
    return F.array_sort(
        F.concat(
            find_spans(text, ASSIGNED, "assign", 0, lambda m: F.length(assigned(m)) >= 12, assigned),
            find_spans(text, ACCESS, "access", 1, lambda m: F.lit(True)),
            find_spans(text, HEX, "hex", 2, lambda m: F.lit(True)),
        )
    )


def value_frequency(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value hash.

    ``candidates`` has ``value_hash``, ``repository`` and ``owner``; nulls
    count as one more repository or owner.  Every step aggregates before its
    shuffle, so a value found everywhere moves one row per task.
    """
    return (
        candidates.groupBy("value_hash", "owner", "repository")
        .agg(F.count(F.lit(1)).alias("found"))
        .groupBy("value_hash", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"), F.sum("found").alias("found"))
        .groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.sum("found").alias("found"))
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
    example_repositories: int = 100,
) -> DataFrame:
    """Find secrets and tell live-looking ones from widely copied examples.

    A value that ``example_owners`` or more owners hold, or
    ``example_repositories`` or more repositories of however few owners, is an example (from a
    manual or a licence text); any other looks live.  Key-like runs of no
    known format (``opaque``) are reported only if they look live and lie in no
    other span.

    Returns one row per input row: ``doc_id``, ``base`` and ``added`` (arrays
    of spans), ``n_live`` and ``n_example``.  Null or empty text has no
    spans; rows that repeat an id give equal rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(text_col).alias("_text"),
    )
    found = narrow.select(
        "doc_id",
        "repository",
        "owner",
        base_spans(text).alias("base"),
        find_spans(text, OPAQUE, "opaque", 3, _opaque).alias("opaque"),
    )
    hashed = lambda spans: F.transform(spans, lambda s: s.withField("value", F.sha2(s["value"], 256)))
    found = staged(found.select("doc_id", "repository", "owner", hashed(F.col("base")).alias("base"), hashed(outside(F.col("opaque"), 3, F.col("base"))).alias("opaque")))

    spans = found.select("doc_id", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span"))
    spans = spans.withColumn("value_hash", F.col("span.value"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    judged = spans.join(staged(value_frequency(spans)), "value_hash").withColumn("live", live)
    by_doc = judged.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.when(F.col("live") & (F.col("span.kind") == "opaque"), F.col("span"))).alias("added"),
        F.count_distinct(F.when(F.col("live"), F.col("span"))).alias("n_live"),
        F.count_distinct(F.when(~F.col("live"), F.col("span"))).alias("n_example"),
    )
    return found.join(by_doc, found["doc_id"].eqNullSafe(by_doc["_id"]), "left").select(
        "doc_id",
        "base",
        F.coalesce(F.col("added"), F.array().cast(found.schema["base"].dataType)).alias("added"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the base spans, and all spans as text."""
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "added"))).alias("spans"),
        "n_live",
        "n_example",
    )
