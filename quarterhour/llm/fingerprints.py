"""Winnowed fingerprints of texts, and how alike neighbouring texts are, with Spark expressions only.

Every run of ``GRAM`` words is hashed.  Of each ``WINDOW`` consecutive hashes the smallest
is selected, the rightmost one on a tie, and kept with its position.  Two texts that
share ``GRAM + WINDOW - 1`` consecutive words therefore share at least one selected hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterhour.llm.tokens import words_of
from quarterhour.session import broadcast_if_small
from quarterhour.tables import read_table

GRAM = 5
WINDOW = 4

#: Rows that share a block when texts are lined up with their successors.
BLOCK_ROWS = 1000

#: A selected hash and its position in one number: 32 bits of hash, then the position counted
#: down from this value, so that the smallest number is the smallest hash at the rightmost position.
_LAST = (1 << 31) - 1


def _runs(items: Column, length: int, combine) -> Column:
    """``combine`` applied to every run of ``length`` items, for arrays of at least that size."""
    return F.transform(F.sequence(F.lit(0), F.size(items) - length),
                       lambda i: combine(i, [F.get(items, i + j) for j in range(length)]))


def _packed(hash64: Column, position: Column) -> Column:
    return F.shiftleft(hash64.bitwiseAND(F.lit(0xFFFFFFFF)), 31) + (F.lit(_LAST).cast("long") - position)


def winnow(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` with column ``out``: the selected (hash, position) numbers of ``text`` in text order.

    A text of fewer than ``GRAM`` words is one gram; one with fewer than ``WINDOW`` grams
    is one window; a text without words, or null, has none.
    """
    hashes, grams = f"_{out}_words", f"_{out}_grams"
    h, g = F.col(hashes), F.col(grams)
    none = F.array().cast("array<bigint>")
    return (docs
            .withColumn(hashes, F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)))
            .withColumn(grams, F.when(F.size(h) >= GRAM,
                                      _runs(h, GRAM, lambda i, run: _packed(F.xxhash64(*run), i)))
                        .when(F.size(h) > 0, F.array(_packed(F.xxhash64(h), F.lit(0)))).otherwise(none))
            .withColumn(out, F.when(F.size(g) >= WINDOW,
                                    F.array_distinct(_runs(g, WINDOW, lambda i, run: F.least(*run))))
                        .when(F.size(g) > 0, F.array(F.array_min(g))).otherwise(none))
            .drop(hashes, grams))


def fingerprint_text(selected: Column) -> Column:
    """Selected hashes as ``position:hash`` parts, joined by spaces."""
    return F.array_join(F.transform(selected, lambda v: F.concat(
        (F.lit(_LAST).cast("long") - v.bitwiseAND(F.lit(_LAST))).cast("string"), F.lit(":"),
        F.hex(F.shiftright(v, 31)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two texts' selected hashes, whatever their positions; 1 if both have none."""
    a, b = (F.array_distinct(F.transform(x, lambda v: F.shiftright(v, 31))) for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def with_successor_blocks(docs: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """``docs`` laid out so that a window function sees each row's successor in the order of ``key``.

    Returns the rows with helper columns ``_block`` and ``_guest``, and the window.  Rows are
    grouped in blocks of neighbouring keys; the first row of the next block (of the first block
    after the last) visits each block as a guest, which the caller drops at the end.  Null keys
    come first.  So no task sees more than some blocks, and nothing is sorted in one place.
    """
    k = F.col(key).cast("double")
    low, high, rows = docs.agg(F.min(k), F.max(k), F.count(F.lit(1))).first()
    width = max((high - low) * BLOCK_ROWS / rows, 1.0) if rows and low is not None else 1.0
    block = F.coalesce(F.floor((k - F.lit(low or 0.0)) / width), F.lit(-1)).cast("long")
    placed = docs.withColumn("_block", block).withColumn("_guest", F.lit(False))
    firsts = placed.groupBy("_block").agg(F.min(key).alias("_first"))
    ring = Window.orderBy("_block")
    everything = Window.partitionBy()
    hosts = firsts.select("_block", "_first", F.coalesce(
        F.lag("_block").over(ring), F.max("_block").over(everything)).alias("_host"))
    blocks = rows // BLOCK_ROWS + 2
    guests = (docs.withColumn("_block", block)
              .join(broadcast_if_small(hosts.withColumnRenamed("_block", "_home"), blocks),
                    (F.col("_block") == F.col("_home")) & F.col(key).eqNullSafe(F.col("_first")))
              .select(*docs.columns, F.col("_host").alias("_block"), F.lit(True).alias("_guest")))
    tie = [F.col(c) for c in docs.columns if c != key]
    return placed.unionByName(guests), Window.partitionBy("_block").orderBy("_guest", key, *tie)


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited copy, and their likeness.

    The edited copy has its second half (rounded down) replaced by as many first characters
    of the next text in the order of ``key``, or all of them; the last text is followed by
    the first.  Null texts count as empty, rows with equal keys follow each other in the
    order of their text, and only ``key`` and ``text`` are read.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    laid, order = with_successor_blocks(rows, "_key")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (laid.withColumn("n_chars", F.char_length("_text").cast("long"))
              .withColumn("_next", F.lead("_text").over(order))
              .withColumn("_edited", F.concat(F.substr(F.col("_text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                              F.substr(F.col("_next"), F.lit(1), half))))
    marked = winnow(edited, "_text", "_marks").withColumn("_next_marks", F.lead("_marks").over(order))
    marked = winnow(marked.where(~F.col("_guest")), "_edited", "_edited_marks")
    return marked.select(
        F.col("_key").alias(key), "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("_marks")).alias("fingerprint"),
        fingerprint_text(F.col("_edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("_marks"), F.col("_edited_marks")).alias("near_edited"),
        likeness(F.col("_marks"), F.col("_next_marks")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
