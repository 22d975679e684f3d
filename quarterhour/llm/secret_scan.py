"""Find credentials in texts with Spark expressions only.

Three patterns give the base spans: assignments to a name such as ``token``, cloud access
keys and long hexadecimal runs.  Besides them, long strings that mix letters and digits
are secrets when some window of them looks random: its Shannon entropy reaches the
threshold of its character class.  The entropy follows from the character counts of the
window, which change by one character in and one out at each step.  Strings on the
allow-list, such as UUIDs, are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.llm.tokens import keeps_columns
from quarterhour.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")

#: Kind of span and its pattern, in the order in which spans of one start are listed.
PATTERNS = (
    ("assign", ASSIGNMENT),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"[0-9a-f]{16,}"),
    ("entropy", r"[A-Za-z0-9+/_=-]{20,}"),
)

#: Fewest characters that an assigned value has.
ASSIGNED_CHARS = 12

#: Characters in the entropy window, and the entropy in bits from which a class looks random.
WINDOW = 20
HEX_BITS = 3.0
MIXED_BITS = 3.7

#: Strings that look random but identify things in public: UUIDs, paths of plain words, long dates.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[A-Za-z]+([/_=+-]+([A-Za-z]+|[0-9]{1,4}))+$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[A-Za-z0-9_-]*$",
)

_MASK = "[secret]"
_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"


def _located(text: Column, rank: int) -> Column:
    """Leftmost matches of a pattern that do not overlap, with their code point offsets."""
    kind, pattern = PATTERNS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())
    spans = F.aggregate(pairs, start, step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPAN))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def _occurrences(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits over all windows of ``window`` characters; 0 for a shorter string."""
    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(state: Column, char: Column) -> Column:
        full = F.length(state["held"]) == window
        first = F.substring(state["held"], 1, 1)
        leaving = _occurrences(state["held"], first)
        total = F.when(full, state["sum"] - _weight(leaving) + _weight(leaving - 1)).otherwise(state["sum"])
        rest = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        entering = _occurrences(rest, char)
        total = total - _weight(entering) + _weight(entering + 1)
        held = F.concat(rest, char)
        bits = F.when(F.length(held) == window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(held.alias("held"), total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.split(string, ""), start, step, lambda s: s["best"])


def _random_looking(found: Column, allowed: Sequence[str]) -> Column:
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    for pattern in allowed:
        mixed = mixed & ~found.rlike(pattern)
    bits = F.when(found.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
    return F.when(mixed, peak_entropy(found) >= bits).otherwise(False)


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``secrets``: spans of (start, rank, kind, end, found) by start, then kind.

    Offsets count code points from 0, with the end exclusive.  Base spans of different
    kinds may overlap; an entropy span is added only where no base span overlaps it.  A
    null or empty text has no spans.  All rows and columns of ``docs`` stay, except that
    a column already named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(
        F.filter(_located(body, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= ASSIGNED_CHARS),
        _located(body, 1), _located(body, 2))
    out = docs.withColumn("secrets", base)

    def new(span: Column) -> Column:
        clear = ~F.exists(F.col("secrets"), lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return F.when(clear, _random_looking(span["found"], allowed)).otherwise(False)

    return out.withColumn("secrets", F.array_sort(F.concat(F.col("secrets"), F.filter(_located(body, 3), new))))


@keeps_columns
def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; overlapping spans become one mask.

    Rows without secrets, null texts included, stay as they are.
    """
    found = find_secrets(docs.withColumn("_text", F.col(text)), "_text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(F.col("_text"), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"],
                       F.concat(state["parts"], F.array(gap, F.lit(_MASK)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    masked = F.aggregate(
        F.col("secrets"), start, step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(F.col("_text"), s["at"] + 1)))
    out = found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col("_text")))
    return out.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of base spans of each kind and all spans of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["rank"] < 3)

    def count(rank: int) -> Column:
        # Spark hands a second parameter of the function the element's place, so it takes the span alone.
        found = F.filter(spans, lambda s: s["rank"] == rank)
        return F.size(found).cast("long").alias(f"n_{PATTERNS[rank][0]}")

    return find_secrets(docs).select(
        "doc_id", *[count(rank) for rank in range(3)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
