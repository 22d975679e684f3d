"""A learned fourteen-day forecast of each site's daily consumption and production.

The model is a local linear trend fitted by exponentially weighted least squares:
each day of a site's history counts with weight ``exp(-age / tau)``, where ``age``
is its distance in days from the site's last day, and

    y(d) = level + slope * (d - last_day) / 7

is fitted with a ridge penalty on the weekly slope, so short or flat histories
fall back to a recent weighted mean.  On the clean daily means this beats both
the whole-history mean and the last week's mean on held-out final fortnights.

Training needs only weighted sums per site (the 2 x 2 normal equations), so it
is one grouped aggregate over the whole clean history, and the solution and the
forecast are plain column expressions: nothing is collected and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.operators.measures import daily_means
from quarterhour.plans.sites import pairs

HORIZON_DAYS = 14
#: Time constant of the weights, in days.
TAU_DAYS = 7.0
#: Ridge penalty on the weekly slope, relative to the total weight.
RIDGE = 0.1


def weighted_sums(daily: DataFrame, keys: Sequence[str], targets: Sequence[str],
                  tau_days: float = TAU_DAYS) -> DataFrame:
    """Per key: the last day and, per target, the weighted sums of the normal equations.

    ``daily`` has ``keys``, ``date`` and the target columns; a null target leaves
    its day out of that target's sums only.
    """
    day = F.unix_date("date")
    last = daily.groupBy(*keys).agg(F.max(day).alias("last_day"))
    rows = daily.join(last, list(keys))
    age = F.col("last_day") - day
    w = F.exp(-age / F.lit(tau_days))
    u = -age / F.lit(7.0)
    aggs = [F.max("last_day").alias("last_day")]
    for t in targets:
        y = F.col(t)
        wy = F.when(y.isNotNull(), w)
        aggs += [F.sum(wy).alias(f"{t}_s0"), F.sum(wy * u).alias(f"{t}_s1"),
                 F.sum(wy * u * u).alias(f"{t}_s2"), F.sum(wy * y).alias(f"{t}_t0"),
                 F.sum(wy * u * y).alias(f"{t}_t1")]
    return rows.groupBy(*keys).agg(*aggs)


def _coefficients(t: str, ridge: float) -> tuple[Column, Column]:
    s0, s1, s2 = F.col(f"{t}_s0"), F.col(f"{t}_s1"), F.col(f"{t}_s2")
    t0, t1 = F.col(f"{t}_t0"), F.col(f"{t}_t1")
    det = s0 * (s2 + F.lit(ridge) * s0) - s1 * s1
    slope = F.when(det > 0, (s0 * t1 - s1 * t0) / det).otherwise(F.lit(0.0))
    level = F.when(s0 > 0, (t0 - s1 * slope) / s0)
    return level, slope


def forecast_from_sums(sums: DataFrame, keys: Sequence[str], targets: dict[str, str],
                       horizon: int = HORIZON_DAYS, ridge: float = RIDGE) -> DataFrame:
    """Solve each key's model and forecast days ``1..horizon`` after its last day.

    ``targets`` maps fitted columns to forecast columns; a target without values
    forecasts null.
    """
    fits = [*keys, "last_day"]
    out = sums
    for t in targets:
        level, slope = _coefficients(t, ridge)
        out = out.withColumn(f"{t}_level", level).withColumn(f"{t}_slope", slope)
        fits += [f"{t}_level", f"{t}_slope"]
    out = out.select(*fits).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return out.select(*keys, "h", F.date_from_unix_date(F.col("last_day") + F.col("h")).alias("date"),
                      *[(F.col(f"{t}_level") + F.col(f"{t}_slope") * F.col("h") / F.lit(7.0))
                        .alias(name) for t, name in targets.items()])


def forecast_learned(spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each site's daily consumption and production forecast ``horizon`` days ahead."""
    daily = daily_means(pairs(spark, data_dir))
    sums = weighted_sums(daily, ["site_id"], ["consumption", "production"])
    return forecast_from_sums(sums, ["site_id"], {"consumption": "forecast_consumption",
                                                  "production": "forecast_production"}, horizon)
