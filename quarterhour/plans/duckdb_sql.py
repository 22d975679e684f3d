"""Shared pieces of the DuckDB SQL that restates what the jobs compute.

The statements run over views named after the input tables and serve as an
independent, brute-force statement of each job's result: plain windows over
whole series, no chunking.  They are used by the test suite only.
"""

from __future__ import annotations

ISO_INSTANT_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                  r"([Zz]|[+-][0-9]{2}:[0-9]{2})")
POINT_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def instant(col: str) -> str:
    """UTC timestamp from ISO-8601 text with a zone, else null."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '{ISO_INSTANT_RE}') "
            f"THEN timezone('UTC', try_cast(upper(trim({col})) AS TIMESTAMPTZ)) END")


def decimal(col: str) -> str:
    """Double from point-decimal text, else null."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '{POINT_DECIMAL_RE}') "
            f"THEN try_cast(trim({col}) AS DOUBLE) END")


def round2(expr: str) -> str:
    """Half-even rounding to 2 decimals of a double's shortest decimal form."""
    return f"round_even(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE"


def local(col: str) -> str:
    """Europe/Helsinki wall-clock time of a UTC timestamp."""
    return f"(({col}) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Helsinki'"


PARSED = f"""parsed AS (
  SELECT point_id, source_file, line_no, {instant('start_time')} AS ts, {decimal('value')} AS value
  FROM meter_readings)"""

PARSED_WITH_TEXT = f"""parsed AS (
  SELECT point_id, source_file, line_no, {instant('start_time')} AS ts, {decimal('value')} AS value,
         meter_readings.value AS txt
  FROM meter_readings)"""

PARSED_PRICES = f"""parsed_prices AS (
  SELECT area_id, source_file, line_no, {instant('hour')} AS ts, {decimal('price')} AS price
  FROM spot_prices)"""

DEDUPED = """deduped AS (
  SELECT point_id, ts, value, source_file, line_no FROM parsed
  QUALIFY row_number() OVER (PARTITION BY point_id, ts ORDER BY source_file DESC, line_no DESC) = 1)"""

USABLE = """usable AS (
  SELECT * FROM deduped WHERE ts IS NOT NULL AND value IS NOT NULL)"""

FENCES = """fences AS (
  SELECT point_id, q1, q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
  FROM (SELECT point_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM usable GROUP BY point_id))"""

REPAIRED = """flagged AS (
  SELECT u.point_id, u.ts, u.value,
         coalesce(u.value > 0 AND (u.value < f.lower_fence OR u.value > f.upper_fence), false) AS is_outlier,
         row_number() OVER (PARTITION BY u.point_id ORDER BY u.ts) - 1 AS pos,
         CASE WHEN u.value > 0 THEN u.value END AS vv
  FROM usable u JOIN fences f USING (point_id)),
anchored AS (
  SELECT *,
    last_value(CASE WHEN vv IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS p0,
    last_value(vv IGNORE NULLS) OVER w_up AS v0,
    first_value(CASE WHEN vv IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS p1,
    first_value(vv IGNORE NULLS) OVER w_down AS v1
  FROM flagged
  WINDOW w_up AS (PARTITION BY point_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_down AS (PARTITION BY point_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
repaired AS (
  SELECT point_id, ts, value AS raw_value, is_outlier,
    CASE WHEN vv IS NOT NULL THEN vv
         WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
         WHEN p0 IS NOT NULL THEN v0 ELSE v1 END AS value
  FROM anchored)"""

GRID = """span AS (
  SELECT point_id, epoch_us(min(ts)) AS f, epoch_us(max(ts)) AS l FROM usable GROUP BY point_id),
grid AS (
  SELECT point_id, f, k, make_timestamp(f + k * 900000000) AS ts
  FROM (SELECT point_id, f, unnest(generate_series(0, (l - f) // 900000000)) AS k FROM span))"""

FILLED = """slots AS (
  SELECT g.point_id, g.ts, g.k, r.value, coalesce(r.is_outlier, false) AS is_outlier
  FROM grid g LEFT JOIN repaired r ON r.point_id = g.point_id AND r.ts = g.ts),
slot_anchors AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN k END IGNORE NULLS) OVER w_up AS k0,
    last_value(value IGNORE NULLS) OVER w_up AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN k END IGNORE NULLS) OVER w_down AS k1,
    first_value(value IGNORE NULLS) OVER w_down AS v1
  FROM slots
  WINDOW w_up AS (PARTITION BY point_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_down AS (PARTITION BY point_id ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT point_id, ts, is_outlier,
    CASE WHEN value IS NOT NULL THEN value
         WHEN k0 IS NOT NULL AND k1 IS NOT NULL THEN v0 + (v1 - v0) * (k - k0) / (k1 - k0)
         WHEN k0 IS NOT NULL THEN v0 ELSE v1 END AS value
  FROM slot_anchors)"""

CLEAN = f"""clean AS (
  SELECT point_id, ts, lt AS local_time, value, is_outlier,
         year(lt)::INT AS year, month(lt)::INT AS month, strftime(lt, '%b') AS month_name,
         strftime(lt, '%m-%Y') AS month_year, (year(lt) * 100 + month(lt))::INT AS month_year_sort,
         day(lt)::INT AS day, hour(lt)::INT AS hour
  FROM (SELECT *, {local('ts')} AS lt FROM filled))"""

CLEAN_CHAIN = [PARSED, DEDUPED, USABLE, FENCES, REPAIRED, GRID, FILLED, CLEAN]

PRICES_DEDUPED = """prices_deduped AS (
  SELECT area_id, ts, price, source_file, line_no FROM parsed_prices
  QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY source_file DESC, line_no DESC) = 1)"""

MONTHLY_PRICE = f"""monthly_price AS (
  SELECT area_id, year(lt)::INT AS year, month(lt)::INT AS month, avg(price) AS avg_price_eur_mwh
  FROM (SELECT *, {local('ts')} AS lt FROM prices_deduped WHERE ts IS NOT NULL)
  WHERE NOT (year(lt) = 2026 AND month(lt) = 8)
  GROUP BY 1, 2, 3)"""

PRICE_CHAIN = [PARSED_PRICES, PRICES_DEDUPED, MONTHLY_PRICE]

SITES = """sites AS (
  SELECT site_id, any_value(area_id) AS area_id,
         max(CASE WHEN kind = 'consumption' THEN point_id END) AS c_point,
         max(CASE WHEN kind = 'production' THEN point_id END) AS p_point
  FROM metering_points GROUP BY site_id
  HAVING count(*) FILTER (WHERE kind = 'consumption') = 1
     AND count(*) FILTER (WHERE kind = 'production') = 1)"""

ALIGNED = f"""aligned AS (
  SELECT s.site_id, s.area_id, c.ts, c.local_time, c.value AS consumption, p.value AS production
  FROM sites s JOIN clean c ON c.point_id = s.c_point
  JOIN clean p ON p.point_id = s.p_point AND p.ts = c.ts),
paired AS (
  SELECT *, year(local_time)::INT AS year, month(local_time)::INT AS month
  FROM aligned WHERE consumption IS NOT NULL AND production IS NOT NULL)"""

MONTHLY_SS = """monthly_ss AS (
  SELECT site_id, year, month,
         CASE WHEN sum(consumption) <> 0 THEN 100 * sum(production) / sum(consumption) END
           AS self_sufficiency_pct,
         avg(production - consumption) AS avg_balance
  FROM paired GROUP BY site_id, year, month)"""

SITE_CHAIN = [*CLEAN_CHAIN, SITES, ALIGNED]


def with_ctes(parts: list[str], body: str) -> str:
    """One statement: the CTEs in ``parts``, then ``body``."""
    return "WITH " + ",\n".join(parts) + "\n" + body


def extremes_cte(source: str, key: str, value: str) -> str:
    """Highest and lowest month per key, per year and over all years (ties to the earliest)."""
    ranked = []
    for label, order in (("highest", "DESC"), ("lowest", "ASC")):
        ranked.append(f"""SELECT {key}, period, '{label}' AS extreme, year, month, {value} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, period ORDER BY {value} {order}, year, month) AS r
    FROM periods) WHERE r = 1""")
    return f"""periods AS (
  SELECT *, year::VARCHAR AS period FROM {source} WHERE {value} IS NOT NULL
  UNION ALL SELECT *, 'all' AS period FROM {source} WHERE {value} IS NOT NULL),
extremes AS (
  {ranked[0]}
  UNION ALL
  {ranked[1]})"""
