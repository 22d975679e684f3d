"""Fill-in-the-middle training texts: the middle of a text moves behind its beginning and end.

A text is a run of units, each a word with the white space before it; white space at the
end is a unit of its own.  One full match of ``(unit)*`` keeps every repetition of its
group, so the ends of the repetitions give both the number of units and the places to cut.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.llm.tokens import configure_batches, pieces
from quarterhour.tables import read_table

#: Marks before the beginning, the end and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Characters matched at once.  A match takes some 300 bytes a unit, so longer texts are matched
#: in stretches that end with a word.
STRETCH = 1 << 18

_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_WORD_END = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
_MARKS = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
_RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of ``text`` ends."""
    ends, start = [], 0
    while start < len(text):
        cut = _WORD_END.search(text, start + STRETCH)
        stop = cut.start() if cut else len(text)
        ends.append(np.array(_UNITS.fullmatch(text, start, stop).ends(1)))
        start = stop
    return np.concatenate(ends) if ends else np.zeros(0, np.int64)


def rearrange(text: str, draws: tuple[int, int, int, int], fim_percent: int, spm_percent: int) -> tuple:
    """Units, form, lengths of beginning and middle, and the text in that form, cut as ``draws`` say."""
    ends = unit_ends(text)
    first, second, whether, order = draws
    if not text or _MARKS.search(text) or whether % 100 >= fim_percent:
        return len(ends), "plain", None, None, text
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, stop = (int(ends[i - 1]) if i else 0 for i in (low, high))
    before, middle, after = text[:start], text[start:stop], text[stop:]
    if order % 100 < spm_percent:
        form, output = "spm", f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"
    return len(ends), form, start, stop - start, output


def move_middles(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
                 fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``docs`` with a struct ``fim``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts and the form follow from ``seed`` and ``key`` alone, so a repeated run gives the same
    texts.  About ``fim_percent`` of the texts are rearranged, ``spm_percent`` of these with the end
    first (``spm``), the others with the beginning first (``psm``).  Null and empty texts, and texts
    that hold one of the marks, stay as they are (``plain``, with null lengths); a null text counts as
    empty and a null key as an empty one.  A column already named ``fim`` is replaced.
    """
    configure_batches(docs.sparkSession)

    def rows(keys: pa.Array, texts: pa.Array) -> pa.Array:
        found, at = [], 0
        for piece in pieces(texts):
            for one in piece.fill_null("").to_pylist():
                digest = hashlib.sha256(f"{seed}:{keys[at].as_py() or ''}".encode()).digest()
                found.append(rearrange(one, struct.unpack(">4I", digest[:16]), fim_percent, spm_percent))
                at += 1
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, kinds)],
            names=["n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.withColumn("fim", F.arrow_udf(rows, _RESULT)(F.col(key).cast("string"), text))


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text rebuilt from it."""
    moved = move_middles(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return moved.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                        F.sha2("fim.output", 256).alias("output_sha256"),
                        F.sha2(restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
