"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and works on all
rows its predecessor kept; all but the last return the columns of ``documents``.  ``run``
writes each step's rows as Parquet and reads them back for the next, so a lost executor
costs part of one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.llm import packing, quality, secret_scan, similar, substrings
from quarterhour.session import scratch_path
from quarterhour.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules judge poor."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur in several places."""
    return _measured(substrings.without_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return _measured(secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the texts out in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir`` and return the packing plan."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
