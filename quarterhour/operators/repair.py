"""Cleaning of metered series: keep-last, drop, flag, repair and gap-fill.

Every chunk of a series is sorted once.  That one scan notes beside each row what the later
stages need of its neighbours, so that these only read the rows and join one small row per
chunk; just the rows beside a gap are sorted again.

1. ``latest_readings`` - keep the last arrival per instant and chunk the series.
2. ``drop_unusable`` - remove rows whose winning value is null.
3. ``with_neighbours``, ``chunk_contexts``, ``flag_and_repair`` - flag values outside the fences, then replace values
   ``<= 0`` by linear interpolation by row position (first pass).
4. ``fill_slots`` - keep on-grid rows, insert missing slots and interpolate them
   by slot position from the repaired values (second pass).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterhour.operators.chunks import (CHUNK, CHUNK_MICROS, carried_anchors, linear_between,
                                           nearest_anchors, with_chunk)
from quarterhour.operators.dedupe import keep_last_by_place, keep_last_with_audit
from quarterhour.operators.fences import outlier_flag
from quarterhour.operators.grid import QUARTER_HOUR, explode_slots, slot_time


def latest_readings(parsed: DataFrame, keys: Sequence[str], ts: str = "ts", value: str = "value",
                    chunk_micros: int = CHUNK_MICROS, places: DataFrame | None = None,
                    counted: bool = True) -> DataFrame:
    """Last arrival per series and instant; rows without a usable time form one group per series.

    The keep-last aggregate combines copies of an instant map-side, before any shuffle, so a
    group of copies holding a large share of all rows is reduced where it is read;
    only the deduplicated rows (at most one per instant) are then repartitioned by
    ``(keys, _chunk)`` for the window stages.  Returns ``keys, _chunk, ts, value,
    source_file, line_no, _versions, _mismatch``, without file and line when the
    :func:`~quarterhour.operators.dedupe.file_places` are given, and then also without
    ``_versions`` and ``_mismatch`` unless ``counted``.  Values may be null: a later empty value
    beats an earlier reading.
    """
    deduped = (keep_last_with_audit(parsed, keys, value=value, ts=ts) if places is None
               else keep_last_by_place(parsed, places, keys, value=value, ts=ts, counted=counted))
    return with_chunk(deduped, ts, chunk_micros).repartition(*keys, CHUNK)


def drop_unusable(deduped: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose winning value is usable."""
    return deduped.where(F.col(value).isNotNull())


def with_neighbours(deduped: DataFrame, keys: Sequence[str], value: str = "value",
                    step_us: int = QUARTER_HOUR) -> DataFrame:
    """Add to every usable row what its repair and the gaps beside it need of its chunk.

    One sort of each chunk serves both passes.  Adds ``_lp``, the row's place in its chunk;
    ``_begins`` and ``_ends``, whether the row before or after it is anything but one step away;
    and, for values ``<= 0``, the place and value of the nearest positive ones in the chunk
    (``_p0, _v0, _p1, _v1``).  In rows that are not usable the added columns mean nothing.
    """
    chunk = Window.partitionBy(*keys, CHUNK, "_unusable").orderBy("ts")
    upto = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at, step = F.unix_micros("ts"), F.lit(step_us)
    rows = (deduped.withColumn("_unusable", F.col("ts").isNull() | F.col(value).isNull())
            .withColumns({"_lp": F.row_number().over(chunk) - 1,
                          "_begins": at - F.unix_micros(F.lag("ts").over(chunk)),
                          "_ends": F.unix_micros(F.lead("ts").over(chunk)) - at})
            .withColumns({side: F.coalesce(F.col(side) != step, F.lit(True)) for side in ("_begins", "_ends")}))
    valid = F.col(value) > 0
    rows = rows.withColumns({"_p": F.when(valid, F.col("_lp")), "_v": F.when(valid, F.col(value))})
    near = {"_p0": F.last("_p", ignorenulls=True).over(upto), "_v0": F.last("_v", ignorenulls=True).over(upto),
            "_p1": F.expr("lead(_p) IGNORE NULLS").over(chunk), "_v1": F.expr("lead(_v) IGNORE NULLS").over(chunk)}
    return (rows.withColumns(near).withColumns({c: F.when(~valid, F.col(c)) for c in near})
            .drop("_unusable", "_p", "_v"))


def chunk_contexts(rows: DataFrame, fences: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """One row per series and chunk of the usable ``rows``: what their repair needs from outside the chunk.

    ``_off`` rows of the series come before the chunk; ``_prev_c`` and ``_next_c`` are the nearest
    positive values in other chunks, as ``(p, v)``; ``_first_ts`` and ``_last_ts`` span the series.
    """
    place = F.when(F.col(value) > 0, F.col("_lp"))
    summary = rows.groupBy(*keys, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_cmin"), F.max("ts").alias("_cmax"),
        F.min(place).alias("_fp"), F.min_by(value, place).alias("_fv"),
        F.max(place).alias("_lp"), F.max_by(value, place).alias("_lv"))
    series = Window.partitionBy(*keys)
    earlier = series.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({"_off": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                                   "_first_ts": F.min("_cmin").over(series), "_last_ts": F.max("_cmax").over(series)})

    def anchor(p: str, v: str) -> Column:
        return F.when(F.col(p).isNotNull(), F.struct((F.col(p) + F.col("_off")).alias("p"), F.col(v).alias("v")))

    carried = carried_anchors(summary.withColumns({"_fa": anchor("_fp", "_fv"), "_la": anchor("_lp", "_lv")}), keys)
    return (carried.select(*keys, CHUNK, "_off", "_prev_c", "_next_c", "_first_ts", "_last_ts")
            .join(fences.select(*keys, "lower_fence", "upper_fence"), list(keys)))


def flag_and_repair(rows: DataFrame, contexts: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Flag outliers and repair non-positive values by row position.

    ``rows`` are usable rows of :func:`with_neighbours` and ``contexts`` their
    :func:`chunk_contexts`.  Adds ``is_outlier`` (from the unrepaired value), replaces ``value`` by
    the repaired value, keeps the unrepaired one as ``_raw_value``, and adds the row's position
    ``_pos`` in its series and the series' ``_first_ts`` and ``_last_ts`` for the grid.
    """
    pos = F.col("_lp") + F.col("_off")

    def anchor(p: str, v: str, carried: str) -> Column:
        here = F.struct((F.col(p) + F.col("_off")).alias("p"), F.col(v).alias("v"))
        return F.when(F.col(p).isNotNull(), here).otherwise(F.col(carried))

    repaired = F.when(F.col(value) > 0, F.col(value)).otherwise(
        linear_between(pos, anchor("_p0", "_v0", "_prev_c"), anchor("_p1", "_v1", "_next_c")))
    return rows.join(contexts, [*keys, CHUNK]).select(
        *keys, CHUNK, "ts", repaired.alias(value), F.col(value).alias("_raw_value"),
        outlier_flag(F.col(value), F.col("lower_fence"), F.col("upper_fence")).alias("is_outlier"),
        pos.alias("_pos"), "_first_ts", "_last_ts", "_begins", "_ends")


def _on_grid(repaired: DataFrame, step_us: int) -> DataFrame:
    """Rows on the grid anchored at each series' first instant, with slot indexes.

    Adds ``_first_us``, ``_k`` (the row's slot) and ``_kn`` (the last slot).
    """
    first = F.unix_micros(F.col("_first_ts"))
    offset = F.unix_micros(F.col("ts")) - first
    return (repaired.withColumn("_first_us", first)
            .where(offset % F.lit(step_us) == 0)
            .withColumn("_k", (offset / F.lit(step_us)).cast("long"))
            .withColumn("_kn", F.floor((F.unix_micros(F.col("_last_ts")) - first) / F.lit(step_us))
                        .cast("long")))


def _gaps_after(repaired: DataFrame, keys: Sequence[str], value: str, step_us: int) -> DataFrame:
    """The slots after each on-grid row and before the next one, where there can be any."""
    # A row one step from both its neighbours has no gap beside it, so only the others are sorted.
    beside = _on_grid(repaired.where(F.col("_begins") | F.col("_ends")), step_us)
    on = nearest_anchors(beside, keys, "ts", F.struct(F.col(value).alias("x")), position="_k").where("_ends")
    return on.select(
        *keys, "_first_us",
        (F.col("_k") + 1).alias("_gs"),
        F.coalesce(F.col("_next.p") - 1, F.col("_kn")).alias("_ge"),
        F.col("_k").alias("_k0"), F.col(value).alias("_v0"),
        F.col("_next.p").alias("_k1"), F.col("_next.v.x").alias("_v1")).where(F.col("_ge") >= F.col("_gs"))


def gap_ranges(repaired: DataFrame, keys: Sequence[str], value: str = "value",
               step_us: int = QUARTER_HOUR) -> DataFrame:
    """Runs of missing slots between consecutive on-grid rows, and after the last.

    Returns ``keys, _first_us, _gs, _ge`` (first and last missing slot index) with
    the anchors ``_k0, _v0, _k1, _v1`` on either side (``_k1`` null after the last row).
    """
    return _gaps_after(repaired, keys, value, step_us)


def fill_slots(repaired: DataFrame, keys: Sequence[str], value: str = "value",
               step_us: int = QUARTER_HOUR, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """One row per grid slot: on-grid rows as they are, missing slots interpolated.

    Off-grid rows vanish.  A missing slot takes ``v0 + (v1 - v0) * (k - k0) / (k1 - k0)``
    from the on-grid rows around it, or the last value after the last row.  Returns
    ``keys, ts, value, is_outlier``.
    """
    kept = _on_grid(repaired, step_us).select(*keys, "ts", F.col(value), "is_outlier")
    gaps = _gaps_after(repaired, keys, value, step_us)
    slots = explode_slots(gaps, keys, "_first_us", "_gs", "_ge", step_us, chunk_micros)
    prev = F.struct(F.col("_k0").alias("p"), F.col("_v0").alias("v"))
    nxt = F.when(F.col("_k1").isNotNull(), F.struct(F.col("_k1").alias("p"), F.col("_v1").alias("v")))
    inserted = slots.select(*keys, "ts", linear_between(F.col("_k"), prev, nxt).alias(value),
                            F.lit(False).alias("is_outlier"))
    return kept.unionByName(inserted)


__all__ = ["latest_readings", "drop_unusable", "with_neighbours", "chunk_contexts", "flag_and_repair",
           "gap_ranges", "fill_slots", "slot_time"]
