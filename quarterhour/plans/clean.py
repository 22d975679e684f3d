"""End-to-end cleaning of metered series and hourly prices.

:class:`SeriesClean` holds every stage of one clean as a lazy DataFrame, so the
stage queries, the audit and the final series all come from one definition and
agree by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhour.functions.calendar import calendar_fields, local_time
from quarterhour.functions.change import round_half_even
from quarterhour.operators.chunks import CHUNK, CHUNK_MICROS
from quarterhour.operators.dedupe import ARRIVAL_ORDER, file_places, keep_last
from quarterhour.operators.fences import FENCE_MULTIPLIER, iqr_fences
from quarterhour.operators.grid import QUARTER_HOUR
from quarterhour.operators.repair import (chunk_contexts, drop_unusable, fill_slots, flag_and_repair,
                                           gap_ranges, latest_readings, with_neighbours)
from quarterhour.session import BROADCAST_ROW_LIMIT, LOCAL_ZONE, broadcast_if_small, cut_lineage, store_rows

CLEAN_SERIES_COLUMNS = ["point_id", "ts", "local_time", "value", "is_outlier", "year", "month",
                        "month_name", "month_year", "month_year_sort", "day", "hour"]

#: Most series whose per-series tables (fences) are broadcast to the readings.
BROADCAST_SERIES_LIMIT = BROADCAST_ROW_LIMIT


@dataclass
class SeriesClean:
    """All stages of cleaning parsed readings ``(keys, source_file, line_no, ts, value)``.

    ``series_bound`` is an upper bound on the number of series (for instance the
    row count of the series dimension); per-series tables are broadcast only
    when it is known and at most :data:`BROADCAST_SERIES_LIMIT`.

    With ``materialize`` the deduplicated rows, with what each needs of its neighbours, are computed
    once and cut from the lineage (see :func:`~quarterhour.session.store_rows`) when first used: all
    later stages read them.  With ``origins`` they also tell the file and line that each came from.
    Only :meth:`audit` needs the deliveries of each instant ``counted``.
    """

    parsed: DataFrame
    keys: Sequence[str] = ("point_id",)
    step_us: int = QUARTER_HOUR
    chunk_micros: int = CHUNK_MICROS
    fence_multiplier: float = FENCE_MULTIPLIER
    zone: str = LOCAL_ZONE
    series_bound: int | None = None
    materialize: bool = False
    origins: bool = False
    counted: bool = True

    @property
    def _broadcast(self) -> bool:
        return self.series_bound is not None and self.series_bound <= BROADCAST_SERIES_LIMIT

    @cached_property
    def _scanned(self) -> DataFrame:
        """The deduplicated rows beside what :func:`with_neighbours` notes of each."""
        places = None
        if self.materialize and not self.origins:
            places = cut_lineage(file_places(self.parsed, self.keys))
            places = broadcast_if_small(places, places.count())
        rows = latest_readings(self.parsed, self.keys, chunk_micros=self.chunk_micros, places=places,
                               counted=self.counted)
        scanned = with_neighbours(rows if self.origins else rows.drop(*ARRIVAL_ORDER), self.keys, step_us=self.step_us)
        return store_rows(scanned) if self.materialize else scanned

    @cached_property
    def deduped(self) -> DataFrame:
        """Last arrival per series and usable instant, values possibly null."""
        columns = ["ts", "value", *(ARRIVAL_ORDER if self.origins else ()), *(["_mismatch"] if self.counted else ())]
        return self._scanned.where(F.col("ts").isNotNull()).select(*self.keys, CHUNK, *columns)

    @cached_property
    def usable(self) -> DataFrame:
        """Deduplicated rows with a usable value."""
        return drop_unusable(self.deduped)

    @cached_property
    def fences(self) -> DataFrame:
        fences = iqr_fences(self.usable, self.keys, k=self.fence_multiplier, few_keys=self._broadcast)
        return cut_lineage(fences) if self.materialize else fences

    @cached_property
    def _repaired(self) -> DataFrame:
        rows = drop_unusable(self._scanned.where(F.col("ts").isNotNull()))
        contexts = chunk_contexts(rows, self.fences, self.keys)
        if self.materialize:
            contexts = cut_lineage(contexts)
            contexts = broadcast_if_small(contexts, contexts.count())
        return flag_and_repair(rows, contexts, self.keys)

    @cached_property
    def repaired(self) -> DataFrame:
        """Usable rows flagged and repaired by row position (off-grid rows included)."""
        return self._repaired.drop("_begins", "_ends")

    @cached_property
    def filled(self) -> DataFrame:
        """One row per grid slot: ``keys, ts, value, is_outlier``."""
        return fill_slots(self._repaired, self.keys, step_us=self.step_us,
                          chunk_micros=self.chunk_micros)

    @cached_property
    def gaps(self) -> DataFrame:
        """Runs of missing slots before filling."""
        return gap_ranges(self._repaired, self.keys, step_us=self.step_us)

    def series(self, arrange: Callable[[DataFrame], DataFrame] = lambda filled: filled) -> DataFrame:
        """The clean series with local time and calendar fields.

        ``arrange`` deals and sorts the rows before these fields are added, while they are still narrow.
        """
        return with_calendar(arrange(self.filled), self.keys, self.zone)

    def drop_counts(self) -> DataFrame:
        """Rows dropped per series after deduplication: a bad time (0 or 1) and missing values."""
        k = list(self.keys)
        bad = self._scanned.groupBy(*k).agg(
            F.max(F.col("ts").isNull().cast("int")).cast("long").alias("dropped_bad_timestamp"))
        missing = self.deduped.groupBy(*k).agg(
            F.count_if(F.col("value").isNull()).alias("dropped_missing_value"))
        out = bad.join(missing, k, "left")
        dropped = F.coalesce(F.col("dropped_missing_value"), F.lit(0).cast("long"))
        return out.select(*k, "dropped_bad_timestamp", dropped.alias("dropped_missing_value"),
                          (F.col("dropped_bad_timestamp") + dropped).alias("rows_dropped_total"))

    def audit(self) -> DataFrame:
        """Counters of each stage per series; one row per series with any raw row."""
        k = list(self.keys)
        raw = self._scanned.groupBy(*k).agg(
            F.sum("_versions").alias("rows_in"),
            F.max(F.col("ts").isNull().cast("int")).cast("long").alias("dropped_bad_timestamp"))
        dedup = self.deduped.groupBy(*k).agg(
            F.count(F.lit(1)).alias("_deduped"),
            F.count_if(F.col("_mismatch")).alias("duplicates_with_mismatched_values"),
            F.count_if(F.col("value").isNull()).alias("dropped_missing_value"))
        fences = self.fences.select(*k, round_half_even("lower_fence").alias("iqr_lower_bound"),
                                    round_half_even("upper_fence").alias("iqr_upper_bound"))
        rep = self.repaired
        first = F.unix_micros(F.col("_first_ts"))
        grid = rep.groupBy(*k).agg(
            F.count(F.lit(1)).alias("_remaining"),
            F.count_if(F.col("_raw_value") <= 0).alias("values_non_positive"),
            F.count_if(F.col("is_outlier")).alias("values_flagged_outlier"),
            F.count_if((F.unix_micros(F.col("ts")) - first) % F.lit(self.step_us) != 0)
            .alias("off_grid_rows_dropped"),
            F.max(F.floor((F.unix_micros(F.col("_last_ts")) - first) / F.lit(self.step_us)) + 1)
            .alias("_slots"))
        a = (raw.join(dedup, k, "left").join(fences, k, "left").join(grid, k, "left"))
        zero = F.lit(0).cast("long")
        slots = F.coalesce(F.col("_slots"), zero).cast("long")
        remaining = F.coalesce(F.col("_remaining"), zero)
        deduped = F.coalesce(F.col("_deduped"), zero) + F.col("dropped_bad_timestamp")
        return a.select(
            *k, "rows_in",
            (F.col("rows_in") - deduped).alias("duplicate_timestamps_removed"),
            F.coalesce(F.col("duplicates_with_mismatched_values"), zero)
            .alias("duplicates_with_mismatched_values"),
            "dropped_bad_timestamp",
            F.coalesce(F.col("dropped_missing_value"), zero).alias("dropped_missing_value"),
            (F.col("dropped_bad_timestamp") + F.coalesce(F.col("dropped_missing_value"), zero))
            .alias("rows_dropped_total"),
            "iqr_lower_bound", "iqr_upper_bound",
            F.coalesce(F.col("values_non_positive"), zero).alias("values_non_positive"),
            F.coalesce(F.col("values_flagged_outlier"), zero).alias("values_flagged_outlier"),
            F.coalesce(F.col("off_grid_rows_dropped"), zero).alias("off_grid_rows_dropped"),
            (slots - remaining).alias("missing_intervals_filled"),
            slots.alias("rows_out"))


def with_calendar(filled: DataFrame, keys: Sequence[str] = ("point_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows of :attr:`SeriesClean.filled` with local time and calendar fields."""
    return filled.withColumn("local_time", local_time("ts", zone)).select(
        *keys, "ts", "local_time", "value", "is_outlier", *calendar_fields("local_time"))


def monthly_mean_price(parsed_prices: DataFrame, keys: Sequence[str] = ("area_id",),
                       exclude_months: Iterable[tuple[int, int]] = (),
                       zone: str = LOCAL_ZONE) -> DataFrame:
    """Unweighted mean price per key and local year and month.

    Keeps the last arrival per key and hour, drops rows without a usable hour, and
    averages non-null prices, zero and negative ones included.  A month whose
    prices are all null has a null mean; a month without rows is absent.
    ``exclude_months`` lists ``(year, month)`` pairs that hold only spill-over
    hours of the extract window.  Prices are never repaired.
    """
    latest = keep_last(parsed_prices, keys, carry=("price",)).where(F.col("ts").isNotNull())
    lt = local_time("ts", zone)
    m = latest.select(*keys, F.year(lt).alias("year"), F.month(lt).alias("month"), "price")
    out = m.groupBy(*keys, "year", "month").agg(F.avg("price").alias("avg_price_eur_mwh"))
    excluded = [y * 100 + mo for (y, mo) in exclude_months]
    if excluded:
        out = out.where(~(F.col("year") * 100 + F.col("month")).isin(excluded))
    return out
