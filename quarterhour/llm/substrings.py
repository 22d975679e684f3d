"""Remove passages that occur more than once in a collection, wherever they begin.

A passage counts as repeated from ``WINDOW`` consecutive words on.  Each text is parsed
against an index of the whole collection.  Its windows are cut into blocks at seeds, which
depend on the words alone, so equal passages are cut alike.  A greedy factor of the parse is
a run of blocks that the index holds from elsewhere too; around the ends of a factor, where
a block as a whole is new but its seed is known, every single window is looked up.

The index exists only as grouped hashes.  Whoever asks gets back what occurs once, or one
holder of what occurs often, so no group is ever gathered, however many texts share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarterhour.llm.tokens import RangeHash, Words, configure_batches, keeps_columns, mix, pieces
from quarterhour.tables import read_table

#: Words in the shortest passage that counts as repeated.
WINDOW = 35

#: Words in a seed.
SEED = 8

_POSITION_BITS = np.uint64(28)
_POSITION_MASK = np.uint64((1 << 28) - 1)

_KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                    StructField("text", StringType())])


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Blocks:
    """Windows of a few texts, cut into blocks of consecutive windows with the same seed.

    The seed of a window is the run of ``SEED`` words in it with the smallest hash, the
    rightmost on a tie.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.hash = RangeHash(self.words.hash)
        self.windows, self.window_text = self.words.text_of(WINDOW)
        if not len(self.windows):
            self.start = self.end = self.text = np.zeros(0, np.int64)
            self.seed_hash = self.block_hash = np.zeros(0, np.uint64)
            return
        at = np.arange(len(self.words.hash) - SEED + 1)
        grams = self.hash(at, at + SEED)
        order = (grams & ~_POSITION_MASK) | (_POSITION_MASK - at.astype(np.uint64))
        lowest = _sliding_min(order, WINDOW - SEED + 1)[self.windows]
        seed = (_POSITION_MASK - (lowest & _POSITION_MASK)).astype(np.int64)
        first = np.flatnonzero((np.diff(seed, prepend=-1) != 0) | (np.diff(self.window_text, prepend=-1) != 0))
        last = np.append(first[1:], len(seed)) - 1
        self.start, self.end, self.text = self.windows[first], self.windows[last], self.window_text[first]
        self.seed_hash = grams[seed[first]]
        self.block_hash = mix(self.hash(self.start, self.end + WINDOW) + np.uint64(1))

    def listed(self, hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which (hash, text) pairs stand in the text's list."""
        sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
        known = np.asarray(lists.flatten()).view(np.uint64)
        salt = np.uint64(0xD6E8FEB86659FD93)
        return np.isin(mix(hashes + text.astype(np.uint64) * salt),
                       mix(known + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) * salt))

    def doubtful_windows(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and block of every window of the flagged blocks."""
        chosen = np.flatnonzero(blocks)
        sizes = self.end[chosen] - self.start[chosen] + 1
        block = np.repeat(chosen, sizes)
        return np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.start[block], block


def _emit(docs: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]], *lists: str) -> DataFrame:
    """Rows (hash, key, weight) that ``find`` yields for the texts of ``docs`` and their lists."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, start = np.asarray(batch.column(0)), 0
            for piece in pieces(batch.column(1)):
                held = [batch.column(2 + i).slice(start, len(piece)) for i in range(len(lists))]
                hashes, text, weight = find(Blocks(piece), *held)
                yield pa.RecordBatch.from_pydict({
                    "hash": pa.array(hashes.view(np.int64)), "key": pa.array(keys[start + text]),
                    "weight": pa.array(weight.astype(np.int32))})
                start += len(piece)

    return docs.select("_key", "_text", *lists).mapInArrow(rows, "hash long, key long, weight int")


def _answers(rows: DataFrame, once: str, often: str | None = None) -> DataFrame:
    """For each key, the hashes that occur once and, on demand, the frequent ones it shall speak for."""
    groups = rows.groupBy("hash").agg(F.sum("weight").alias("n"), F.min("key").alias("key"))
    if often is None:
        groups = groups.where(F.col("n") == 1)
    lists = [F.collect_list(F.when(F.col("n") == 1, F.col("hash"))).alias(once)]
    if often:
        lists.append(F.collect_list(F.when(F.col("n") > 1, F.col("hash"))).alias(often))
    return groups.groupBy(F.col("key").alias("_key")).agg(*lists)


def _seeds(b: Blocks):
    return b.seed_hash, b.text, np.ones(len(b.text))


def _known_seed(b: Blocks, lone_seeds: pa.Array) -> np.ndarray:
    return ~b.listed(b.seed_hash, b.text, lone_seeds)


def _blocks(b: Blocks, lone_seeds: pa.Array):
    known = _known_seed(b, lone_seeds)
    return b.block_hash[known], b.text[known], np.ones(known.sum())


def _windows(b: Blocks, lone_seeds: pa.Array, lone_blocks: pa.Array, spoken_for: pa.Array):
    known = _known_seed(b, lone_seeds)
    lone = known & b.listed(b.block_hash, b.text, lone_blocks)
    common = known & b.listed(b.block_hash, b.text, spoken_for)
    start, block = b.doubtful_windows(lone | common)
    return b.hash(start, start + WINDOW), b.text[block], np.where(common[block], 2, 1)


def _keep(texts: pa.Array, lone_seeds: pa.Array, lone_blocks: pa.Array, lone_windows: pa.Array) -> pa.Array:
    """Words, removed words and what is left of each text."""
    b = Blocks(texts)
    known = _known_seed(b, lone_seeds)
    lone = known & b.listed(b.block_hash, b.text, lone_blocks)
    cover = np.zeros(len(b.words.hash) + 1, dtype=np.int64)
    factor = known & ~lone
    np.add.at(cover, b.start[factor], 1)
    np.add.at(cover, b.end[factor] + WINDOW, -1)
    start, block = b.doubtful_windows(lone)
    again = start[~b.listed(b.hash(start, start + WINDOW), b.text[block], lone_windows)]
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    gone = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    first = b.words.first
    n_words, n_removed = np.diff(first), np.diff(gone[first])
    kept = []
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").encode().split()
        if n_removed[i]:
            removed = np.diff(gone[first[i]:first[i + 1] + 1])
            words = [w for w, r in zip(words, removed.tolist()) if not r]
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
        names=["n_words", "n_removed", "text"])


def _kept_texts(texts: pa.Array, *lists: pa.Array) -> pa.Array:
    parts, start = [], 0
    for piece in pieces(texts):
        parts.append(_keep(piece, *(x.slice(start, len(piece)) for x in lists)))
        start += len(piece)
    return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_KEPT)


_ARROW_KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``kept``: ``n_words``, ``n_removed`` and the remaining ``text``.

    A word goes when some window of ``WINDOW`` words around it also starts anywhere else, in
    the same text or another; all places of a passage go, the first included.  The remaining
    words are joined by single spaces.  A null text counts as empty.  All rows and columns
    of ``docs`` stay, except that a column already named ``kept`` is replaced.

    Rows are told apart by a hash of all their columns; rows equal in every column are fine,
    as they share their result.
    """
    configure_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_key", F.xxhash64(*docs.columns)).withColumn("_text", body)
    parsed = rows.join(_answers(_emit(rows, _seeds), "_seeds"), "_key", "left")
    parsed = parsed.join(_answers(_emit(parsed, _blocks, "_seeds"), "_blocks", "_spoken"), "_key", "left")
    parsed = parsed.join(_answers(_emit(parsed, _windows, "_seeds", "_blocks", "_spoken"), "_windows"), "_key", "left")
    kept = F.arrow_udf(_kept_texts, _KEPT)("_text", "_seeds", "_blocks", "_windows")
    return parsed.withColumn("kept", kept).select(*[c for c in docs.columns if c != "kept"], "kept")


@keeps_columns
def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; texts of which nothing is left are dropped.

    Texts without repeated passages keep their white space.
    """
    out = remove_repeats(docs, text)
    cut = F.col("kept.n_removed") > 0
    return (out.where(~cut | (F.col("kept.text") != ""))
            .withColumn(text, F.when(cut, F.col("kept.text")).otherwise(F.col(text))).select(*docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining words of every document."""
    out = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))
