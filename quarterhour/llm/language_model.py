"""Score texts by how much likelier they are under a target language model than under a background one.

The target model learns from chosen texts and the background model from an equally large
random part of the collection, so that rare words are as likely to be missing from either.
Both are bigram models over words that fall back on their own word frequencies, and these
on the word frequencies of the whole collection.  Every word and every pair of words counts by
its own 64-bit hash, however large the collection grows.  The score of a text is its mean loss
per word under the background model less that under the target model, in bits: positive for
texts like the target.

Texts are dealt into chunks and hashes into ranges.  Each chunk sends its distinct words and
pairs with their counts to the ranges, and each range adds up the counts and answers every
chunk for the hashes it sent.  So no task holds more than a chunk or a range, a frequent word
weighs no more than a rare one, and the numbers of chunks and ranges follow the size of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quarterhour.llm.tokens import Words, configure_batches, mix, pieces
from quarterhour.session import broadcast_if_small
from quarterhour.tables import read_table

#: Bytes of text in a chunk, and of text whose words or pairs one range of hashes takes, about.
CHUNK_BYTES = 5 << 20
RANGE_BYTES = 8 << 20

#: Share of the pair estimate in a word's probability, and of the whole collection in the word estimate.
PAIR_WEIGHT = 0.5
SHARED_WEIGHT = 0.2

_SENT = "range int, chunk int, hashes binary, counts binary"
_ANSWERED = "chunk int, range int, counts binary, totals array<long>"


def _words_and_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash with the word before, and text of every word; the first word follows a start mark."""
    words, pairs, numbers, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for piece in pieces(texts):
        w = Words(piece, lower=True)
        text = np.repeat(np.arange(len(piece)), np.diff(w.first))
        before = np.zeros(len(w.hash), dtype=np.uint64)
        same = text[1:] == text[:-1]
        before[1:][same] = w.hash[:-1][same]
        words.append(w.hash)
        pairs.append(mix(before * np.uint64(0xD6E8FEB86659FD93) + w.hash))
        numbers.append(text + start)
        start += len(piece)
    return np.concatenate(words), np.concatenate(pairs), np.concatenate(numbers)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, the first bytes of all before the second ones, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _learned(rows: pa.Table) -> np.ndarray:
    """Which texts count for the target, for the background and for the whole collection."""
    chosen = [rows.column(c).to_numpy().astype(bool) for c in ("_target", "_background")]
    return np.stack([*chosen, np.ones(len(rows), dtype=bool)])


def _send(rows: pa.Table, text: str, ranges: int) -> pa.Table:
    """The distinct words (ranges from 0) and pairs (after those) of a chunk, with their counts by model."""
    word, pair, number = _words_and_pairs(rows.column(text).combine_chunks())
    learned = _learned(rows)
    starts = np.arange(ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges if ranges > 1 else 0)
    hashes, counts = [], []
    for values, models in ((word, 3), (pair, 2)):
        distinct, which = np.unique(values, return_inverse=True)
        sums = np.stack([np.bincount(which, learned[m, number], len(distinct)) for m in range(models)]).astype(np.int64)
        cuts = [*np.searchsorted(distinct, starts), len(distinct)]
        for a, b in zip(cuts, cuts[1:]):
            hashes.append(_packed(distinct[a:b]))
            counts.append(_packed(sums[:, a:b]))
    return pa.table({"range": pa.array(range(2 * ranges), pa.int32()),
                     "chunk": pa.array([rows.column("_chunk")[0].as_py()] * (2 * ranges), pa.int32()),
                     "hashes": pa.array(hashes, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _answer(rows: pa.Table, ranges: int) -> pa.Table:
    """For each chunk the counts over all chunks of what it sent; ``totals`` also has the number of distinct hashes."""
    models = 3 if rows.column("range")[0].as_py() < ranges else 2
    hashes = [_unpacked(h.as_py(), np.uint64) for h in rows.column("hashes")]
    counts = np.concatenate([_unpacked(c.as_py(), np.int64).reshape(models, -1) for c in rows.column("counts")], axis=1)
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.stack([np.bincount(which, c, len(distinct)) for c in counts]).astype(np.int64)
    ends = np.cumsum([len(h) for h in hashes])
    answers = [_packed(sums[:, which[end - len(h):end]]) for h, end in zip(hashes, ends)]
    totals = [*sums.sum(axis=1).tolist(), len(distinct)]
    return pa.table({"chunk": rows.column("chunk"), "range": rows.column("range"),
                     "counts": pa.array(answers, pa.binary()),
                     "totals": pa.array([totals] * len(rows), pa.list_(pa.int64()))})


def _own_counts(which: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word or pair occurs in its own text."""
    _, group, size = np.unique(text * (which.max(initial=0) + 1) + which, return_inverse=True, return_counts=True)
    return size[group]


def _gains(texts: pa.Array, learned: np.ndarray, answers: pa.Table, ranges: int) -> np.ndarray:
    """Mean over each text's words of the background loss less the target loss; 0 without words.

    A text is scored without its own counts, so that one a model has learned from gets no
    better score than a like one it has not.
    """
    word, pair, text = _words_and_pairs(texts)
    answers = answers.sort_by("range")
    parts = [c.as_py() for c in answers.column("counts")]
    totals = np.sum([t.as_py() for t in answers.column("totals")[:ranges]], axis=0)
    found, own = [], []
    for values, models, sent in ((word, 3, parts[:ranges]), (pair, 2, parts[ranges:])):
        which = np.unique(values, return_inverse=True)[1]
        counts = np.concatenate([_unpacked(p, np.int64).reshape(models, -1) for p in sent], axis=1)
        own.append(_own_counts(which, text))
        found.append(counts[:, which])
    first = np.diff(text, prepend=-1) != 0
    everywhere = (found[0][2] - own[0] + 1.0) / (totals[2] + totals[3])
    losses = []
    for model in range(2):
        seen = learned[model, text]
        words, pairs = found[0][model] - own[0] * seen, found[1][model] - own[1] * seen
        context = np.where(first, 0, np.roll(words, 1))
        pairs = np.minimum(pairs, np.minimum(context, words))
        single = (1 - SHARED_WEIGHT) * words / max(totals[model], 1) + SHARED_WEIGHT * everywhere
        losses.append(-np.log2(PAIR_WEIGHT * pairs / np.maximum(context, 1) + (1 - PAIR_WEIGHT) * single))
    count = np.bincount(text, minlength=len(texts))
    return np.bincount(text, losses[1] - losses[0], minlength=len(texts)) / np.maximum(count, 1)


def score_texts(docs: DataFrame, target: Column, text: str = "text") -> DataFrame:
    """``docs`` with a column ``gain``: bits per word by which the target model beats the background.

    ``target`` marks the rows the target model learns from (null: not).  The background rows
    are drawn by the hash of the whole row.  Texts without words and null texts get 0.  A
    column already named ``gain`` is replaced.
    """
    configure_batches(docs.sparkSession)
    wanted = F.coalesce(target, F.lit(False))
    share, size = docs.agg(F.avg(wanted.cast("double")), F.sum(F.octet_length(text).cast("long"))).first()
    chunks, ranges = (1 + (size or 0) // n for n in (CHUNK_BYTES, RANGE_BYTES))
    row = F.xxhash64(*docs.columns)
    drawn = F.pmod(row, F.lit(1 << 30)) < int((share or 0.0) * (1 << 30))
    kept = [c for c in docs.columns if c != "gain"]
    dealt = docs.select(*kept, wanted.alias("_target"), drawn.alias("_background"),
                        F.pmod(F.xxhash64(row), F.lit(chunks)).cast("int").alias("_chunk"))
    answers = (dealt.groupBy("_chunk").applyInArrow(lambda rows: _send(rows, text, ranges), _SENT)
               .groupBy("range").applyInArrow(lambda rows: _answer(rows, ranges), _ANSWERED))

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        gains = _gains(rows.column(text).combine_chunks(), _learned(rows), answers, ranges)
        return rows.select(kept).append_column("gain", pa.array(gains, pa.float64()))

    schema = StructType([docs.schema[c] for c in kept]).add("gain", DoubleType())
    out = dealt.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(scored, schema)
    return out.select(*docs.columns, *([] if "gain" in docs.columns else ["gain"]))


def document_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled good and harmless, in bits per word.

    The ids of the good documents go to every task while they are few enough, so that the
    texts need no shuffle.
    """
    labels = (read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0))
              .select(F.col("doc_id").alias("_good")).distinct())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = docs.join(broadcast_if_small(labels, labels.count()), F.col("doc_id") == F.col("_good"), "left")
    return score_texts(marked, F.col("_good").isNotNull()).select("doc_id", "gain")
