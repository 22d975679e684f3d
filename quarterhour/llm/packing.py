"""Pack texts into training sequences of fixed length, keeping sources and copies apart.

Texts go into bins by conflict-constrained best fit: the longest first, each into the fullest
bin that still has room and holds neither a text of the same source nor a copy.  Bins lie in
the order of their free room and carry bitmaps of their sources and duplicate clusters, so
the search starts at the tightest bin and moves on until one is compatible.

Only ids and lengths are shuffled.  Rows are dealt by hash into shards of about
``SHARD_ROWS``, each packed in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.llm.tokens import words_of
from quarterhour.tables import read_table

#: Words in a training sequence.
CAPACITY = 2048

#: Rows packed together; more rows fill bins a little better and take longer.
SHARD_ROWS = 20_000

_PLAN = "_shard long, bin long, slot int, doc_id long, first_word long, n_words long"


def _bits(values: pd.Series, repeated_only: bool = False) -> np.ndarray:
    """One of 64 bits for each value, 0 for null and, on demand, for values that occur once.

    Values that share a bit are kept apart like equal ones, which never breaks a constraint.
    """
    codes, _ = pd.factorize(values)
    bits = np.uint64(1) << (codes % 64).astype(np.uint64)
    needed = codes >= 0
    if repeated_only and len(codes):
        needed &= np.bincount(codes + 1)[codes + 1] > 1
    return np.where(needed, bits, np.uint64(0))


class Bins:
    """Open bins in the order of their free room."""

    def __init__(self, capacity: int):
        self.capacity, self.count, self.open = capacity, 0, 0
        self.room = np.zeros(64, dtype=np.int64)
        self.number = np.zeros(64, dtype=np.int64)
        self.sources = np.zeros(64, dtype=np.uint64)
        self.clusters = np.zeros(64, dtype=np.uint64)

    def put(self, size: int, source: np.uint64, cluster: np.uint64) -> int:
        """Number of the tightest compatible bin, which takes the item; a new one if none fits."""
        at = self._successor(size, source, cluster)
        if at < 0:
            number, room = self.count, self.capacity
            self.count += 1
        else:
            number, room = int(self.number[at]), int(self.room[at])
            source, cluster = source | self.sources[at], cluster | self.clusters[at]
            self._shift(at + 1, self.open, -1)
            self.open -= 1
        if room > size:
            self._insert(room - size, number, source, cluster)
        return number

    def _successor(self, size: int, source: np.uint64, cluster: np.uint64) -> int:
        at, step = int(np.searchsorted(self.room[:self.open], size)), 64
        while at < self.open:
            end = min(at + step, self.open)
            clear = ((self.sources[at:end] & source) | (self.clusters[at:end] & cluster)) == 0
            first = int(clear.argmax())
            if clear[first]:
                return at + first
            at, step = end, step * 4
        return -1

    def _shift(self, start: int, end: int, by: int) -> None:
        for column in (self.room, self.number, self.sources, self.clusters):
            column[start + by:end + by] = column[start:end].copy()

    def _insert(self, room: int, number: int, source: np.uint64, cluster: np.uint64) -> None:
        if self.open == len(self.room):
            for name in ("room", "number", "sources", "clusters"):
                setattr(self, name, np.concatenate([getattr(self, name), np.zeros_like(getattr(self, name))]))
        at = int(np.searchsorted(self.room[:self.open], room))
        self._shift(at, self.open, 1)
        self.room[at], self.number[at], self.sources[at], self.clusters[at] = room, number, source, cluster
        self.open += 1


def pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Bin and slot of each row of one shard."""
    rows = rows.sort_values(["n_words", "doc_id", "first_word"], ascending=[False, True, True], ignore_index=True)
    bins = Bins(capacity)
    sources, clusters = _bits(rows["source"]), _bits(rows["cluster"], repeated_only=True)
    rows["bin"] = [bins.put(n, s, c) for n, s, c in zip(rows["n_words"].tolist(), sources, clusters)]
    rows["slot"] = rows.groupby("bin").cumcount()
    return rows[["_shard", "bin", "slot", "doc_id", "first_word", "n_words"]]


def pack(docs: DataFrame, size: Column, source: Column, cluster: Column, doc_id: str = "doc_id",
         capacity: int = CAPACITY) -> DataFrame:
    """Where each text goes: ``bin_id``, ``slot``, ``doc_id``, ``first_word`` and ``n_words``.

    A text longer than ``capacity`` is cut into full sequences and a rest, so every word has
    a place.  Texts without words have none and do not appear.  No bin holds two pieces of
    one source or of one cluster; null sources and clusters conflict with nothing.  Rows with
    equal ids are packed like different texts.
    """
    pieces = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), size.cast("long").alias("_size"),
                          source.cast("string").alias("source"), cluster.alias("cluster"))
              .where(F.col("_size") > 0)
              .withColumn("first_word", F.explode(F.sequence(F.lit(0), F.col("_size") - 1, F.lit(capacity))))
              .withColumn("n_words", F.least(F.col("_size") - F.col("first_word"), F.lit(capacity).cast("long"))))
    shards = max(1, docs.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("doc_id", "first_word", "cluster"), F.lit(shards))
    packed = (pieces.select(shard.alias("_shard"), "doc_id", "first_word", "n_words", "source", "cluster")
              .groupBy("_shard").applyInPandas(lambda rows: pack_shard(rows, capacity), _PLAN))
    return packed.select(F.concat_ws("-", "_shard", "bin").alias("bin_id"),
                         "slot", "doc_id", "first_word", "n_words")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Packing of a table with ``doc_id``, ``text`` and ``source``; equal texts are one cluster."""
    return pack(docs, F.size(words_of(F.col("text"))), F.col("source"), F.xxhash64("text"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents: which text lies where."""
    return pack_texts(read_table(spark, data_dir, "documents"))
