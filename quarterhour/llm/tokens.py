"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

Texts arrive as Arrow arrays.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.  Hashes are sums of random values
times powers of an odd base, so the hash of any range is a difference of two prefix
sums; two different ranges collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from inspect import signature

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text held as numpy arrays at a time; one longer text is taken whole.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                  np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: dict[str, np.ndarray] = {}


def configure_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of texts small, so that a worker's memory does not depend on their length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keeps_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``step``, which returns the columns of its first argument, give back their values too.

    It sees all columns but those that its arguments ``text`` and ``doc_id`` name under neutral names,
    so that none is taken for one of its own.
    """
    @wraps(step)
    def kept(docs: DataFrame, *args, **named) -> DataFrame:
        given = signature(step).bind(docs, *args, **named)
        given.apply_defaults()
        used = {given.arguments.get("text"), given.arguments.get("doc_id")}
        neutral = docs.toDF(*[c if c in used else f"_input_{i}" for i, c in enumerate(docs.columns)])
        return step(neutral, *args, **named).toDF(*docs.columns)
    return kept


def words_of(text: Column) -> Column:
    """The words of a text column as an array; null gives an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _table(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """Powers of ``base``; the table of a usual piece is kept, a longer one is not."""
    if n <= PIECE_BYTES + 1:
        if kind not in _powers:
            _powers[kind] = _power_table(base, PIECE_BYTES + 1)
        return _powers[kind]
    return _power_table(base, n)


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RangeHash:
    """Hashes of arbitrary ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _table("up", _BASE, n + 1)[:n], out=self._sums[1:])
        self._down = _table("down", _INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class Words:
    """The words of a few texts: hashes, and for text ``i`` the range ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] \
            else np.zeros(0, np.uint8)
        self.at = at - at[0]
        self.bytes = _LOWER[raw] if lower else raw
        word = np.zeros(len(raw) + 2, dtype=bool)
        word[1:-1] = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[self.at] = True
        self.start = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        self.end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        self.first = np.searchsorted(self.start, self.at)
        self.byte_hash = RangeHash(_BYTE_VALUES[self.bytes])
        self.hash = self.byte_hash(self.start, self.end)

    def text_of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all runs of ``n`` words within one text, and the index of that text."""
        counts = np.maximum(np.diff(self.first) - n + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(len(text)) - before[text] + self.first[text], text


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``PIECE_BYTES`` each, with at least one text."""
    sizes = np.asarray(pc.binary_length(texts.fill_null("")).cast(pa.int64()))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PIECE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
