"""Reference SQL (DuckDB dialect) for exploration questions on the raw and
cleaned tables."""

from gridcast.plans.cleaning_sql import CLEAN_DEMAND_CTE

_TRIMMED = "regexp_replace(city_name, '^\\s+|\\s+$', '', 'g')"

WEATHER_DUPLICATE_ROWS_SQL = f"""
WITH exact AS (
    SELECT {_TRIMMED} AS city, count(*) AS n
    FROM weather_hourly
    GROUP BY dt_iso, city_name, "temp", temp_min, temp_max, pressure, humidity, wind_speed, wind_deg, rain_1h,
             clouds_all, weather_id, weather_main, weather_description, weather_icon
), keyed AS (
    SELECT {_TRIMMED} AS city, count(*) AS n
    FROM weather_hourly
    GROUP BY {_TRIMMED}, timezone('UTC', TRY_CAST(dt_iso AS TIMESTAMPTZ))
)
SELECT e.city, e.n_rows, e.n_exact_duplicates, k.n_key_duplicates
FROM (SELECT city, sum(n) AS n_rows, sum(n - 1) AS n_exact_duplicates FROM exact GROUP BY city) e
JOIN (SELECT city, sum(n - 1) AS n_key_duplicates FROM keyed GROUP BY city) k USING (city)
"""

WEATHER_BOX_STATS_SQL = f"""
WITH long AS (
    SELECT {_TRIMMED} AS city, 'pressure' AS measure, pressure AS v FROM weather_hourly
    WHERE pressure IS NOT NULL AND NOT isnan(pressure)
    UNION ALL
    SELECT {_TRIMMED}, 'wind_speed', wind_speed FROM weather_hourly
    WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed)
), q AS (
    SELECT city, measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY city, measure
)
SELECT city, measure, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM long JOIN q USING (city, measure)
GROUP BY city, measure, q1, median, q3
"""

MEASURES_AS_FLOAT_SQL = """
SELECT obs_id, dt_iso, city_name, CAST("temp" AS FLOAT) AS "temp", CAST(temp_min AS FLOAT) AS temp_min,
       CAST(temp_max AS FLOAT) AS temp_max, CAST(pressure AS FLOAT) AS pressure,
       CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
       CAST(wind_deg AS FLOAT) AS wind_deg, CAST(rain_1h AS FLOAT) AS rain_1h,
       CAST(clouds_all AS FLOAT) AS clouds_all, weather_id, weather_main, weather_description, weather_icon
FROM weather_hourly
"""

MONTHLY_LOAD_TREND_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + """
, monthly AS (
    SELECT area_code, date_trunc('month', ts) AS month, avg(total_load_actual) AS y
    FROM clean_demand WHERE total_load_actual IS NOT NULL GROUP BY ALL
), indexed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY area_code ORDER BY month) - 1 AS DOUBLE) AS x FROM monthly
)
SELECT area_code, count(*) AS n_months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_per_month,
       CASE WHEN count(*) >= 2 THEN 12 * regr_slope(y, x) END AS slope_per_year,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM indexed GROUP BY area_code
"""
)

STORE_DIVERGENCE_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + """
, docs AS (
    SELECT area_code,
           timezone('UTC', TRY_CAST(split_part(_id, '|', 2) AS TIMESTAMPTZ)) AS ts,
           timezone('UTC', "timestamp") AS doc_ts,
           demand.total_load_actual AS doc_load
    FROM hourly_documents
), recs AS (
    SELECT area_code, ts, total_load_actual AS stored_load FROM stored_demand
    WHERE area_code IN (SELECT DISTINCT area_code FROM hourly_documents)
), j AS (
    SELECT coalesce(d.area_code, r.area_code) AS area_code, coalesce(d.ts, r.ts) AS ts,
           d.doc_load, r.stored_load, d.area_code IS NOT NULL AS has_doc, r.area_code IS NOT NULL AS has_rec,
           d.doc_ts
    FROM docs d FULL OUTER JOIN recs r ON d.area_code = r.area_code AND d.ts = r.ts
)
SELECT area_code, ts, 'missing_document' AS kind, doc_load, stored_load FROM j WHERE has_rec AND NOT has_doc
UNION ALL
SELECT area_code, ts, 'missing_record', doc_load, stored_load FROM j WHERE has_doc AND NOT has_rec
UNION ALL
SELECT area_code, ts, 'load_differs', doc_load, stored_load FROM j
WHERE has_doc AND has_rec AND (doc_load IS NULL OR abs(doc_load - stored_load) > 0.005)
UNION ALL
SELECT area_code, ts, 'timestamp_moved', doc_load, stored_load FROM j
WHERE has_doc AND doc_ts IS DISTINCT FROM ts
"""
)
