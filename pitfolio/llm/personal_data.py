"""Personal data in text: patterns propose, checksums confirm, context words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitfolio.llm.spans import count_kind, find_spans, written

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Characters of a bank account number, and the countries whose numbers have that many.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
#: Country code, two check digits, and the account in groups or in one piece, as long as the country has it.
IBAN = (
    r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:"
    + "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_LENGTHS.items())
    + r")(?![A-Za-z0-9])"
)
#: Three, two and four digits: personal numbers, but also part numbers; context decides.
NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_BYTES = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

#: Score of a confirmed span without context, and the words before it that raise the score.
SCORES = {
    "email": (0.8, "mail|contact|write"),
    "ip": (0.5, "ip|address|host|server"),
    "card": (0.8, "card|visa|credit|pay"),
    "phone": (0.6, "phone|call|tel|mobile|fax"),
    "iban": (0.8, "iban|account|bank|transfer"),
    "number": (0.3, "ssn|social|security|tax|passport"),
}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether a bank account number without spaces leaves 1 when divided by 97."""

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(account, (i + 3) % F.length(account) + 1, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), add) == 1


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """Spans of personal data with a score each.

    E-mail addresses, IP addresses, card and phone numbers that pass their
    checks are always kept (``base``).  Bank accounts and personal
    numbers (``added``) need a score of ``least_score``, which a number without
    a checksum reaches only near a context word.

    Returns one row per input row: ``doc_id``, ``base``, ``added``, and
    ``scored``, both together with scores.  Null or empty text has no spans;
    other columns are ignored.
    """
    text = F.col("_text")

    def between(low: int, high: int):
        return lambda m: F.length(_digits(m)).between(low, high)

    card = lambda m: F.when(between(14, 19)(m), luhn(_digits(m))).otherwise(False)
    base = F.concat(
        find_spans(text, EMAIL, "email", 0, lambda m: F.lit(True), holds="@", context=CONTEXT_CHARS),
        find_spans(text, IP, "ip", 1, lambda m: m.rlike(_BYTES), context=CONTEXT_CHARS),
        find_spans(text, CARD, "card", 2, card, context=CONTEXT_CHARS),
        find_spans(text, PHONE, "phone", 3, between(10, 15), holds="+", context=CONTEXT_CHARS),
    )
    extra = F.concat(
        find_spans(text, IBAN, "iban", 4, lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))), context=CONTEXT_CHARS),
        find_spans(text, NUMBER, "number", 5, lambda m: F.lit(True), context=CONTEXT_CHARS),
    )

    def score(span: Column) -> Column:
        near = F.lower(span["value"])
        value = F.lit(0.0)
        for kind, (plain, words) in SCORES.items():
            value = F.when(span["kind"] == kind, plain + F.when(near.rlike(words), CONTEXT_BONUS).otherwise(0.0)).otherwise(value)
        return span.withField("value", F.round(value, 2).cast("string"))

    found = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        "doc_id", F.array_sort(base).alias("_base"), extra.alias("_extra")
    )
    scored = found.select(
        "doc_id",
        F.transform("_base", score).alias("base"),
        F.filter(F.transform("_extra", score), lambda s: s["value"].cast("double") >= least_score).alias("added"),
    )
    return scored.withColumn("scored", F.array_sort(F.concat("base", "added")))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the base spans, and all spans as text with their scores."""
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("scored")).alias("spans"),
        F.array_join(F.transform("scored", lambda s: s["value"]), ",").alias("scores"),
    )
