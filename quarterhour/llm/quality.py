"""Quality of texts by weak supervision: simple rules vote, and their agreement tells how far to trust each.

Every rule votes for "good", votes for "poor" or abstains.  Expectation-maximisation
over the counts of all vote patterns estimates how often each rule is right, and the
posterior probability of a good text replaces the demand that every rule must pass.
There are at most ``3 ** len(RULES)`` patterns, so only these counts, taken over all
texts, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarterhour.llm.tokens import RangeHash, Words, configure_batches, keeps_columns, mix, pieces
from quarterhour.tables import read_table

SYMBOLS = b"#*$%&|<>"

#: Rule name, measure, and the bounds at or below which it votes one way and above which the other.
#: Between the bounds it abstains.  "low" rules call small values good, "high" rules large ones.
RULES = (
    ("few_symbols", "symbols_per_word", 0.05, 0.2, "low"),
    ("few_repeated_lines", "repeated_line_share", 0.35, 0.6, "low"),
    ("few_repeated_words", "repeated_word_share", 0.1, 0.3, "low"),
    ("few_stutters", "stutter_share", 0.05, 0.2, "low"),
    ("few_capitals", "capital_share", 0.2, 0.5, "low"),
    ("few_exclamations", "exclamations_per_word", 0.1, 0.4, "low"),
    ("plain_words", "plain_word_share", 0.7, 0.85, "high"),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_letters", "n_exclamations", "n_plain_words", "n_stutters")

_TYPE = StructType([StructField(c, LongType()) for c in COUNTS])


def _marks(*chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(b"".join(chars), np.uint8))


_SYMBOL = _marks(SYMBOLS)
_CAPITAL = _marks(bytes(range(65, 91)))
_LETTER = _marks(bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)))
_EXCLAMATION = _marks(b"!")
_STOP = _marks(b".,;:!?").astype(np.int64)
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _repeats(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Group number and group size of each (text, hash) pair."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    return group, size


def _count(texts: pa.Array, run: int) -> list[np.ndarray]:
    w = Words(texts)
    n = len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[w.at])

    word_text = np.repeat(np.arange(n), np.diff(w.first))
    word_bytes = np.zeros(len(w.bytes) + 1, dtype=np.int64)
    np.add.at(word_bytes, w.start, 1)
    np.add.at(word_bytes, w.end, -1)
    in_word = np.cumsum(word_bytes[:-1]) > 0

    starts, text = w.text_of(run)
    group, size = _repeats(RangeHash(w.hash)(starts, starts + run), text)
    cover = np.zeros(len(w.hash) + 1, dtype=np.int64)
    twice = starts[size[group] > 1]
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + run, -1)
    repeated = word_text[np.cumsum(cover[:-1]) > 0]

    breaks = np.flatnonzero(w.bytes == 10)
    line_start = np.unique(np.concatenate([w.at[:-1], breaks + 1]))
    line_start = line_start[line_start < len(w.bytes)]
    line_text = np.searchsorted(w.at, line_start, side="right") - 1
    next_break = np.append(breaks, len(w.bytes))[np.searchsorted(breaks, line_start)]
    line_end = np.minimum(next_break, w.at[line_text + 1])
    filled = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, line_start)
    line_start, line_end, line_text = line_start[filled], line_end[filled], line_text[filled]
    group, size = _repeats(w.byte_hash(line_start, line_end), line_text)
    lines = np.bincount(line_text, minlength=n)
    first_of = np.full(len(size), len(line_text), dtype=np.int64)
    np.minimum.at(first_of, group, np.arange(len(line_text)))
    distinct = np.bincount(line_text[first_of], minlength=n)

    letters = np.concatenate([[0], np.cumsum(_LETTER[w.bytes])])
    body = w.end - _STOP[w.bytes[w.end - 1]]
    plain = (body > w.start) & (letters[body] - letters[w.start] == body - w.start)
    again = (w.hash[1:] == w.hash[:-1]) & (word_text[1:] == word_text[:-1])
    return [np.diff(w.first), per_text(in_word & _FIRST_BYTE[w.bytes]), per_text(_SYMBOL[w.bytes]),
            lines - distinct, np.bincount(repeated, minlength=n), lines,
            per_text(_CAPITAL[w.bytes]), per_text(_LETTER[w.bytes]), per_text(_EXCLAMATION[w.bytes]),
            np.bincount(word_text[plain], minlength=n), np.bincount(word_text[1:][again], minlength=n)]


@F.arrow_udf(_TYPE)
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of words, characters, symbols and repetitions of each text (null counts as empty)."""
    parts = [_count(p, 8) for p in pieces(texts)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def _measures(c: Column) -> dict[str, Column]:
    words = F.greatest(c["n_words"], F.lit(1)).cast("double")
    return {
        "symbols_per_word": c["n_symbols"] / words,
        "repeated_line_share": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
        "repeated_word_share": c["n_repeat_words"] / words,
        "capital_share": c["n_capitals"] / F.greatest(c["n_letters"], F.lit(1)),
        "exclamations_per_word": c["n_exclamations"] / words,
        "plain_word_share": c["n_plain_words"] / words,
        "stutter_share": c["n_stutters"] / words,
    }


def vote_pattern(counts: Column) -> Column:
    """One character per rule: ``+`` for good, ``-`` for poor, ``0`` for an abstention."""
    measures = _measures(counts)
    votes = []
    for _, measure, low, high, kind in RULES:
        below, above = ("+", "-") if kind == "low" else ("-", "+")
        value = measures[measure]
        votes.append(F.when(value <= low, below).when(value > high, above).otherwise("0"))
    return F.concat(*votes)


def fit_posteriors(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of a good text for each vote pattern, by expectation-maximisation.

    Votes are taken as independent given the text's quality.  The start trusts each
    rule's poor vote and doubts its good vote slightly, which fixes the meaning of the
    two classes; pseudo-counts keep every estimate inside (0, 1).
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    weight = np.array([patterns[k] for k in keys], dtype=float)
    votes = np.array([[{"+": 0, "0": 1, "-": 2}[v] for v in k] for k in keys])
    poor = (votes == 2).sum(1)
    good = np.where(poor == 0, 0.95, 0.5 ** (2 * poor))
    one_hot = np.eye(3)[votes]
    prior_counts = np.array([[8.0, 1.0, 1.0], [1.0, 1.0, 2.0]])
    for _ in range(rounds):
        share = (weight * good).sum() / weight.sum()
        share = min(max(share, 1e-6), 1 - 1e-6)
        logs = []
        for side, base in ((good, prior_counts[0]), (1 - good, prior_counts[1])):
            seen = np.einsum("p,prv->rv", weight * side, one_hot) + base
            logs.append(np.log(seen / seen.sum(1, keepdims=True)))
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", one_hot, logs[0] - logs[1])
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return dict(zip(keys, good.tolist()))


def score_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``pattern``, ``posterior``, ``base_failed``, ``kept``.

    ``base_failed`` marks texts of under 20 words and those with over 30 % of their
    words in repeated runs of eight; they are never kept.  Other texts are kept when the
    posterior probability of being good reaches ``threshold``.  A null text counts as
    empty and so fails; an empty table gives an empty result.  All rows and columns of
    ``docs`` stay, except that a column already named ``quality`` is replaced.
    """
    configure_batches(docs.sparkSession)
    counts = docs.select(text_counts(F.col(text)).alias("c"))
    patterns = {r["p"]: r["n"] for r in counts.groupBy(vote_pattern(F.col("c")).alias("p"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    posterior = fit_posteriors(patterns)
    table = F.create_map(*[F.lit(x) for kv in posterior.items() for x in kv]) if posterior \
        else F.create_map(F.lit(""), F.lit(0.0))
    scored = docs.withColumn("quality", text_counts(F.col(text)))
    c = F.col("quality")
    failed = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
    scored = scored.withColumn("quality", c.withField("pattern", vote_pattern(c)).withField("base_failed", failed))
    scored = scored.withColumn("quality", c.withField("posterior", table[c["pattern"]]))
    return scored.withColumn("quality", c.withField(
        "kept", ~c["base_failed"] & (F.coalesce(c["posterior"], F.lit(0.0)) >= threshold)))


@keeps_columns
def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with their own columns."""
    return score_quality(docs, text).where(F.col("quality.kept")).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, posterior quality and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    q = score_quality(docs)
    return q.select("doc_id", *[F.col("quality")[c].alias(c) for c in COUNTS[:5]],
                    F.col("quality.base_failed"), F.col("quality.posterior"), F.col("quality.kept"))
