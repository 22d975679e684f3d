"""Incremental refresh of the clean series and the monthly prices as extract files come and go.

A store is a folder in which nothing is ever rewritten.  Every change - files applied, files
withdrawn - is a version that adds, below ``version=...``, to

* ``raw/`` the lines of newly applied files, with the key they count for (a point, or a local month);
* ``touched/`` the keys whose output the change affects;
* ``output/`` the whole output of just these keys, recomputed from all lines of the files that
  now apply;
* ``log/`` the files applied or withdrawn.  This one small file is written last and makes the
  version count, so a stopped change has no effect and is simply made again.

The table of a store takes each key's rows from the last version that touched it.  It always
equals a full run over the files that apply, whatever the order in which they came, and the
files of untouched keys stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.functions.calendar import local_time
from quarterhour.plans.clean import CLEAN_SERIES_COLUMNS, SeriesClean, monthly_mean_price
from quarterhour.plans.prices import SPILL_OVER_MONTHS
from quarterhour.session import broadcast_if_small, configure, cut_lineage
from quarterhour.sources.raw import parse_prices, parse_readings

#: Folders into which the raw lines of a version are dealt by key, so that a change reads few of them.
BUCKETS = 64

BUCKET = "_bucket"
MONTH_KEY = "_month"


class _Store:
    """Files of raw lines, and an output table kept by ``key``."""

    key: str
    order: Sequence[str]

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _keyed(self, lines: DataFrame) -> DataFrame:
        """``lines`` as they are kept, with the key column."""
        raise NotImplementedError

    def _output(self, lines: DataFrame, keys: int) -> DataFrame:
        """The output of ``keys`` keys from all their kept lines, with the key column, arranged for the files."""
        raise NotImplementedError

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Ranges of key and time keep the rows of one key in few files, and a hot key in several tasks.
        return rows.repartitionByRange(*self.order).sortWithinPartitions(*self.order)

    def _read(self, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{part}")

    def _write(self, df: DataFrame, part: str, version: str, *partitions: str) -> None:
        df.write.partitionBy(*partitions).parquet(f"{self.root}/{part}/version={version}")

    def log(self) -> DataFrame:
        """Every change so far: ``version``, ``source_file`` and whether it was ``applied`` or withdrawn."""
        try:
            return self._read("log").select("version", "source_file", "applied")
        except AnalysisException:
            return self.spark.createDataFrame([], "version string, source_file string, applied boolean")

    def applied_files(self) -> DataFrame:
        """The files that apply now, each with the version that brought its lines."""
        last = F.max(F.struct("version", "applied")).alias("last")
        return self.log().where("source_file is not null").groupBy("source_file").agg(last).where(
            "last.applied").select("source_file", "last.version")

    def _versions(self) -> list[str]:
        """The versions that count, one for each change, in order."""
        return sorted(r[0] for r in self.log().select("version").distinct().collect())

    def _next_version(self) -> str:
        """A name that sorts after all versions so far and that no stopped change has used."""
        return f"v{len(self._versions()) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def apply(self, batch: DataFrame) -> bool:
        """Take in the files of ``batch`` (whole files of raw lines); False when all of them apply already."""
        new = cut_lineage(batch.select("source_file").distinct().join(self.applied_files(), "source_file", "left_anti"))
        count = new.count()
        if not count:
            return False
        version = self._next_version()
        lines = self._keyed(batch.join(broadcast_if_small(new, count), "source_file", "left_semi"))
        self._write(lines.withColumn(BUCKET, self._bucket()), "raw", version, BUCKET)
        touched = self._read(f"raw/version={version}").select(self.key).distinct()
        files = self.applied_files().unionByName(new.withColumn("version", F.lit(version)))
        self._change(version, touched, files, new.withColumn("applied", F.lit(True)))
        return True

    def withdraw(self, files: DataFrame) -> bool:
        """Take the files named in ``source_file`` back out, as if they had never come; False when none applies.

        Readings that they had revised or emptied return to what the other files say.  A withdrawn file
        can be applied again.
        """
        applied = self.applied_files()
        gone = cut_lineage(applied.join(files.select("source_file").distinct(), "source_file", "left_semi"))
        count = gone.count()
        if not count:
            return False
        touched = self._lines(gone, count).select(self.key).distinct()
        self._change(self._next_version(), touched, applied.join(gone, "source_file", "left_anti"),
                     gone.select("source_file", F.lit(False).alias("applied")))
        return True

    def _lines(self, files: DataFrame, count: int) -> DataFrame:
        """The kept lines of ``files``, each as the version that applied it last brought them."""
        versions = [r[0] for r in files.select("version").distinct().collect()]
        return self._read("raw").where(F.col("version").isin(versions)).join(
            broadcast_if_small(files, count), ["source_file", "version"], "left_semi")

    def _change(self, version: str, touched: DataFrame, files: DataFrame, log: DataFrame) -> None:
        """Recompute the ``touched`` keys from the lines of ``files``, then make the version count."""
        self._write(touched, "touched", version)
        touched, files = self._read(f"touched/version={version}"), cut_lineage(files)
        keys = touched.count()
        buckets = [r[0] for r in touched.select(self._bucket()).distinct().collect()]
        lines = (self._lines(files, files.count()).where(F.col(BUCKET).isin(buckets))
                 .join(broadcast_if_small(touched, keys), self.key, "left_semi").drop("version", BUCKET))
        self._publish(version, self._output(lines, keys), log)

    def _publish(self, version: str, output: DataFrame, log: DataFrame) -> None:
        self._write(output, "output", version)
        self._write(log.coalesce(1), "log", version)

    def fold(self) -> None:
        """Write the table anew as one version, so that later reads skip all earlier ones."""
        version = self._next_version()
        rows = self._arranged(self._rows())
        self._write(self._read("touched").where(F.col("version").isin(self._versions())).select(self.key).distinct(),
                    "touched", version)
        self._publish(version, rows, self.spark.createDataFrame([(None, None)], "source_file string, applied boolean"))

    def _rows(self) -> DataFrame:
        """Each key's rows of the last version that touched it."""
        touched = self._read("touched").where(F.col("version").isin(self._versions()))
        newest = touched.groupBy(self.key).agg(F.max("version").alias("_newest"))
        live = [r[0] for r in newest.select("_newest").distinct().collect()]
        replaced = cut_lineage(touched.where(F.col("version").isin(live)).join(newest, self.key)
                               .where("version < _newest").select(self.key, "version"))
        return self._read("output").where(F.col("version").isin(live)).join(
            broadcast_if_small(replaced, replaced.count()), [self.key, "version"], "left_anti").drop("version")


class CleanSeriesStore(_Store):
    """The clean series of every point, kept equal to a full clean of the files that apply."""

    key, order = "point_id", ("point_id", "ts")

    def _keyed(self, lines: DataFrame) -> DataFrame:
        return lines

    def _output(self, lines: DataFrame, keys: int) -> DataFrame:
        clean = SeriesClean(parse_readings(lines), series_bound=keys, materialize=True, counted=False)
        return clean.series(self._arranged)

    def table(self) -> DataFrame:
        """The stored clean series."""
        return self._rows().select(*CLEAN_SERIES_COLUMNS)


class MonthlyPriceStore(_Store):
    """Monthly mean prices, kept equal to a full run over the price files that apply.

    Lines are kept by the local month of their hour; those without a usable hour share one month
    that never has an output.
    """

    key, order = MONTH_KEY, (MONTH_KEY, "area_id")

    def __init__(self, spark: SparkSession, root: str,
                 exclude_months: Sequence[tuple[int, int]] = SPILL_OVER_MONTHS):
        super().__init__(spark, root)
        self.exclude_months = tuple(exclude_months)

    def _keyed(self, lines: DataFrame) -> DataFrame:
        at = local_time("ts")
        return parse_prices(lines).select("area_id", "source_file", "line_no", "ts", "price",
                                          F.coalesce(F.year(at) * 100 + F.month(at), F.lit(0)).alias(MONTH_KEY))

    def _output(self, lines: DataFrame, keys: int) -> DataFrame:
        monthly = monthly_mean_price(lines.drop(MONTH_KEY), ("area_id",), self.exclude_months)
        return self._arranged(monthly.withColumn(MONTH_KEY, F.col("year") * 100 + F.col("month")))

    def table(self) -> DataFrame:
        """The stored monthly prices."""
        return self._rows().select("area_id", "year", "month", "avg_price_eur_mwh")
