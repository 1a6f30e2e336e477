"""Reference SQL (DuckDB dialect) for the questions on stored demand."""

from gridcast.plans.cleaning_sql import CLEAN_DEMAND_CTE, CLEAN_GENERATION_CTE, CLEAN_WEATHER_CTE

_WITH = "WITH" + CLEAN_DEMAND_CTE

DEMAND_IN_RANGE_SQL = (
    _WITH
    + """
SELECT area_code, ts, total_load_actual, price_actual FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts) AS rn
    FROM stored_demand
    WHERE ts BETWEEN TIMESTAMP '2022-06-01 00:00:00' AND TIMESTAMP '2022-06-01 23:00:00'
) WHERE rn <= 10
"""
)

MONTHLY_SUMMARY_SQL = (
    _WITH
    + """
SELECT area_code, month, round(avg_load, 0) AS avg_load_mw, round(avg_price, 2) AS avg_price, n_hours FROM (
    SELECT area_code, date_trunc('month', ts) AS month, avg(total_load_actual) AS avg_load,
           avg(price_actual) AS avg_price, count(*) AS n_hours,
           row_number() OVER (PARTITION BY area_code ORDER BY date_trunc('month', ts)) AS rn
    FROM stored_demand GROUP BY area_code, date_trunc('month', ts)
) WHERE rn <= 12
"""
)

LIST_RECORDS_PAGE_SQL = (
    _WITH
    + """
SELECT position, area_code, ts, total_load_actual, price_actual, price_day_ahead FROM (
    SELECT *, row_number() OVER (ORDER BY ts, area_code) AS position FROM stored_demand
) WHERE position BETWEEN 201 AND 300
"""
)

LATEST_RECORD_SQL = (
    _WITH
    + """
SELECT area_code, ts, total_load_actual, price_actual, price_day_ahead FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS rn FROM stored_demand
) WHERE rn = 1
"""
)

RECORDS_IN_RANGE_SQL = (
    _WITH
    + """
SELECT area_code, ts, total_load_actual, price_actual, price_day_ahead FROM stored_demand
WHERE ts BETWEEN TIMESTAMP '2022-03-01 00:00:00' AND TIMESTAMP '2022-03-07 23:00:00'
ORDER BY ts, area_code
"""
)

RECORDS_AT_LATEST_HOUR_SQL = (
    _WITH
    + """
SELECT area_code, ts, total_load_actual, price_actual, price_day_ahead FROM stored_demand
WHERE ts = (SELECT max(ts) FROM stored_demand)
"""
)

RECORD_LOOKUP_SQL = (
    _WITH
    + """
, wanted AS (
    SELECT DISTINCT area_code, timezone('UTC', TRY_CAST(record_id AS TIMESTAMPTZ)) AS ts
    FROM record_changes
    WHERE store = 'relational' AND record_id IS NOT NULL
      AND regexp_matches(trim(record_id), '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:?\\d{2})$')
)
SELECT w.area_code, w.ts, s.area_code IS NOT NULL AS found,
       s.total_load_actual, s.price_actual, s.price_day_ahead
FROM wanted w LEFT JOIN stored_demand s ON w.area_code = s.area_code AND w.ts = s.ts
WHERE w.ts IS NOT NULL
"""
)

SERIES_COVERAGE_SQL = (
    _WITH
    + """
SELECT area_code, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(epoch(max(ts)) / 3600) - ceil(epoch(min(ts)) / 3600) + 1 AS BIGINT) AS n_expected,
       CAST(floor(epoch(max(ts)) / 3600) - ceil(epoch(min(ts)) / 3600) + 1 AS BIGINT)
         - count(DISTINCT CASE WHEN epoch(ts) % 3600 = 0 THEN ts END) AS n_missing
FROM clean_demand GROUP BY area_code
"""
)

DAILY_LOAD_MEANS_SQL = (
    _WITH
    + """
SELECT area_code, CAST(ts AS DATE) AS day, count(*) AS n_hours,
       avg(total_load_actual) AS mean_load, avg(price_actual) AS mean_price
FROM clean_demand GROUP BY area_code, CAST(ts AS DATE)
"""
)

SEASONAL_LOAD_PROFILE_SQL = (
    _WITH
    + """
SELECT area_code, 'hour' AS part, CAST(hour(ts) AS INTEGER) AS value, count(*) AS n_rows, avg(total_load_actual) AS mean_load
FROM clean_demand GROUP BY ALL
UNION ALL
SELECT area_code, 'weekday', CAST((dayofweek(ts) + 6) % 7 AS INTEGER), count(*), avg(total_load_actual)
FROM clean_demand GROUP BY ALL
UNION ALL
SELECT area_code, 'month', CAST(month(ts) AS INTEGER), count(*), avg(total_load_actual)
FROM clean_demand GROUP BY ALL
"""
)

LOAD_SKEWNESS_SQL = (
    _WITH
    + """
SELECT area_code, n,
       CASE WHEN n >= 3 AND m2 > 0 THEN sqrt(n * (n - 1)) / (n - 2) * m3 / pow(m2, 1.5) END AS skew
FROM (
    SELECT c.area_code, count(c.total_load_actual) AS n,
           avg(pow(c.total_load_actual - a.mu, 2)) AS m2, avg(pow(c.total_load_actual - a.mu, 3)) AS m3
    FROM clean_demand c JOIN (SELECT area_code, avg(total_load_actual) AS mu FROM clean_demand GROUP BY area_code) a
      USING (area_code)
    WHERE c.total_load_actual IS NOT NULL
    GROUP BY c.area_code
)
"""
)

DESCRIBE_MEASURES_SQL = (
    _WITH
    + """
, long AS (
    SELECT * FROM clean_demand
    UNPIVOT INCLUDE NULLS (v FOR measure IN (total_load_actual, price_actual, price_day_ahead))
)
SELECT area_code, measure, count(v) AS n,
       round_even(avg(v), 2) AS mean,
       round_even(CASE WHEN count(v) >= 2 THEN stddev_samp(v) END, 2) AS stddev,
       round_even(min(v), 2) AS min,
       round_even(quantile_cont(v, 0.25), 2) AS q25,
       round_even(quantile_cont(v, 0.5), 2) AS q50,
       round_even(quantile_cont(v, 0.75), 2) AS q75,
       round_even(max(v), 2) AS max
FROM long GROUP BY area_code, measure
"""
)

ROLLING_MEAN_LOAD_SQL = (
    _WITH
    + """
SELECT area_code, ts, total_load_actual,
       CASE WHEN count(total_load_actual) OVER w = 24 THEN avg(total_load_actual) OVER w END AS ma24
FROM clean_demand
WINDOW w AS (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""
)

# Stored weather observations: cleaned weather of cities with an area, at hours
# that have a stored demand row, rounded as stored.
_STORED_WEATHER = """
, stored_weather AS (
    SELECT s.area_code, w.ts, round(w.temp, 2) AS temp, round(w.humidity, 1) AS humidity
    FROM clean_weather w JOIN weather_sites s ON s.city_name = w.city_name
    SEMI JOIN stored_demand d ON d.area_code = s.area_code AND d.ts = w.ts
    WHERE s.area_code IS NOT NULL
)
"""

LATEST_SNAPSHOT_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_WEATHER_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + _STORED_WEATHER
    + """
, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS rn FROM stored_demand)
    WHERE rn = 1
), temps AS (
    SELECT area_code, ts, avg(temp) AS t FROM stored_weather SEMI JOIN latest USING (area_code, ts) GROUP BY ALL
), gen AS (
    SELECT area_code, ts, sum(round(generation_mw, 2)) AS total
    FROM clean_generation SEMI JOIN latest USING (area_code, ts) GROUP BY ALL
)
SELECT l.area_code, l.ts, l.total_load_actual, l.price_actual,
       round(temps.t, 2) AS avg_temp_c, round(gen.total, 0) AS total_generation_mw
FROM latest l LEFT JOIN temps USING (area_code, ts) LEFT JOIN gen USING (area_code, ts)
"""
)

PEAK_HOURS_WITH_WEATHER_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_WEATHER_CTE
    + _STORED_WEATHER
    + """
, hours AS (SELECT area_code, ts, avg(temp) AS t, avg(humidity) AS h FROM stored_weather GROUP BY ALL)
SELECT area_code, CAST(rn AS INTEGER) AS rank, ts, total_load_actual,
       round(t, 2) AS avg_temp_c, round(h, 0) AS avg_humidity
FROM (
    SELECT d.area_code, d.ts, d.total_load_actual, hours.t, hours.h,
           row_number() OVER (PARTITION BY d.area_code ORDER BY d.total_load_actual DESC, d.ts) AS rn
    FROM stored_demand d JOIN hours USING (area_code, ts)
)
WHERE rn <= 5
"""
)
