"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Time zone of the local calendar used for months, days and hours.
LOCAL_ZONE = "Europe/Helsinki"

#: Most rows of a table that a job broadcasts to every task; larger tables are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its known row count is at most ``limit``.

    ``rows`` is a proven bound, such as the count of a small dimension table; with
    no bound the join is left to the planner.
    """
    return F.broadcast(df) if rows is not None and rows <= limit else df


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Timestamps are UTC instants; local wall time is an instant shifted by the
    zone's offset and read as ``timestamp_ntz`` in the session zone, so the session
    zone must be UTC for local times and ``date_format`` to mean what the code says.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs.

    ``quarterhour.output.dir`` when set, else a folder below the configured
    ``spark.checkpoint.dir``, else one below the warehouse folder (where managed tables
    live).  It stays the same when the application restarts, so that streams and
    refreshes find their earlier progress and outputs.
    """
    root = spark.conf.get("quarterhour.output.dir", None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/quarterhour-outputs"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the output folder."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """This application's checkpoint folder, if one is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so that every later use reads it instead of recomputing it.

    With a checkpoint folder (``spark.checkpoint.dir``) the rows are written there
    by a reliable checkpoint, which survives the loss of executors; without one they are persisted to memory and disk.  An
    eager checkpoint writes its rows in a second job after the first has counted
    them, so the rows are cached for that one step and released after it.
    """
    if _checkpoint_dir(df.sparkSession):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def store_rows(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for large tables: their rows are written once as Parquet below the checkpoint folder.

    Later uses then read only the columns they need, which takes a fraction of the time and
    disk of checkpointed rows.
    """
    root = _checkpoint_dir(df.sparkSession)
    if not root:
        return cut_lineage(df)
    path = f"{root}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
