"""Reference SQL (DuckDB dialect) for the cleaning jobs and the stored demand.

Each statement reads the raw exports as tables of the same names and states
the result independently of the Spark plans, so tests can compare the two.
Interpolation is written with running ``last_value``/``first_value`` windows.
"""

# Cleaned demand: parse to UTC, one row per (area, instant), NaN as null, time
# interpolation per area for each of the three measures.
CLEAN_DEMAND_CTE = """
demand_parsed AS (
    SELECT DISTINCT
        area_code,
        timezone('UTC', CAST(time AS TIMESTAMPTZ)) AS ts,
        CASE WHEN isnan(total_load_actual) THEN NULL ELSE total_load_actual END AS l,
        CASE WHEN isnan(price_actual) THEN NULL ELSE price_actual END AS p,
        CASE WHEN isnan(price_day_ahead) THEN NULL ELSE price_day_ahead END AS d
    FROM energy_hourly
),
demand_neighbours AS (
    SELECT *, epoch(ts) AS e,
        last_value(CASE WHEN l IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS l_pt,
        last_value(l IGNORE NULLS) OVER bk AS l_pv,
        first_value(CASE WHEN l IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS l_nt,
        first_value(l IGNORE NULLS) OVER fw AS l_nv,
        last_value(CASE WHEN p IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS p_pt,
        last_value(p IGNORE NULLS) OVER bk AS p_pv,
        first_value(CASE WHEN p IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS p_nt,
        first_value(p IGNORE NULLS) OVER fw AS p_nv,
        last_value(CASE WHEN d IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS d_pt,
        last_value(d IGNORE NULLS) OVER bk AS d_pv,
        first_value(CASE WHEN d IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS d_nt,
        first_value(d IGNORE NULLS) OVER fw AS d_nv
    FROM demand_parsed
    WINDOW bk AS (PARTITION BY area_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           fw AS (PARTITION BY area_code ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
clean_demand AS (
    SELECT area_code, ts,
        coalesce(l, CASE WHEN l_pv IS NULL THEN l_nv WHEN l_nv IS NULL THEN l_pv WHEN l_nt = l_pt THEN l_pv
                         ELSE l_pv + (l_nv - l_pv) * (e - l_pt) / (l_nt - l_pt) END) AS total_load_actual,
        coalesce(p, CASE WHEN p_pv IS NULL THEN p_nv WHEN p_nv IS NULL THEN p_pv WHEN p_nt = p_pt THEN p_pv
                         ELSE p_pv + (p_nv - p_pv) * (e - p_pt) / (p_nt - p_pt) END) AS price_actual,
        coalesce(d, CASE WHEN d_pv IS NULL THEN d_nv WHEN d_nv IS NULL THEN d_pv WHEN d_nt = d_pt THEN d_pv
                         ELSE d_pv + (d_nv - d_pv) * (e - d_pt) / (d_nt - d_pt) END) AS price_day_ahead
    FROM demand_neighbours
),
stored_demand AS (
    SELECT area_code, ts,
        round(total_load_actual, 2) AS total_load_actual,
        round(price_actual, 2) AS price_actual,
        round(price_day_ahead, 2) AS price_day_ahead
    FROM clean_demand
    WHERE total_load_actual IS NOT NULL
)
"""

CLEAN_ENERGY_DEMAND_SQL = "WITH" + CLEAN_DEMAND_CTE + "SELECT * FROM clean_demand"

# Cleaned weather: trim names, first report per (instant, city) by obs_id, mask
# outliers, NaN as null, interpolate per city, kelvin to Celsius (half to even).
CLEAN_WEATHER_CTE = """
weather_first AS (
    SELECT ts, city_name,
        CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t,
        CASE WHEN isnan(pressure) OR pressure < 931 OR pressure > 1051 THEN NULL ELSE pressure END AS pr,
        CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h,
        CASE WHEN isnan(wind_speed) OR wind_speed > 50 THEN NULL ELSE wind_speed END AS w,
        CASE WHEN isnan(clouds_all) THEN NULL ELSE clouds_all END AS c
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ts, city_name ORDER BY obs_id) AS rn
        FROM (
            SELECT obs_id, timezone('UTC', CAST(dt_iso AS TIMESTAMPTZ)) AS ts,
                regexp_replace(city_name, '^\\s+|\\s+$', '', 'g') AS city_name,
                temp, pressure, humidity, wind_speed, clouds_all
            FROM weather_hourly
        )
    )
    WHERE rn = 1
),
weather_neighbours AS (
    SELECT *, epoch(ts) AS e,
        last_value(CASE WHEN t IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS t_pt,
        last_value(t IGNORE NULLS) OVER bk AS t_pv,
        first_value(CASE WHEN t IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS t_nt,
        first_value(t IGNORE NULLS) OVER fw AS t_nv,
        last_value(CASE WHEN pr IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS pr_pt,
        last_value(pr IGNORE NULLS) OVER bk AS pr_pv,
        first_value(CASE WHEN pr IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS pr_nt,
        first_value(pr IGNORE NULLS) OVER fw AS pr_nv,
        last_value(CASE WHEN h IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS h_pt,
        last_value(h IGNORE NULLS) OVER bk AS h_pv,
        first_value(CASE WHEN h IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS h_nt,
        first_value(h IGNORE NULLS) OVER fw AS h_nv,
        last_value(CASE WHEN w IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS w_pt,
        last_value(w IGNORE NULLS) OVER bk AS w_pv,
        first_value(CASE WHEN w IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS w_nt,
        first_value(w IGNORE NULLS) OVER fw AS w_nv,
        last_value(CASE WHEN c IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS c_pt,
        last_value(c IGNORE NULLS) OVER bk AS c_pv,
        first_value(CASE WHEN c IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS c_nt,
        first_value(c IGNORE NULLS) OVER fw AS c_nv
    FROM weather_first
    WINDOW bk AS (PARTITION BY city_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           fw AS (PARTITION BY city_name ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
clean_weather AS (
    SELECT ts, city_name,
        -- half to even on the value's shortest decimal text, as Spark rounds doubles
        CAST(round_even(CAST(CAST(coalesce(t, CASE WHEN t_pv IS NULL THEN t_nv WHEN t_nv IS NULL THEN t_pv
                         WHEN t_nt = t_pt THEN t_pv ELSE t_pv + (t_nv - t_pv) * (e - t_pt) / (t_nt - t_pt) END)
                         - 273.15 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS temp,
        coalesce(pr, CASE WHEN pr_pv IS NULL THEN pr_nv WHEN pr_nv IS NULL THEN pr_pv WHEN pr_nt = pr_pt THEN pr_pv
                         ELSE pr_pv + (pr_nv - pr_pv) * (e - pr_pt) / (pr_nt - pr_pt) END) AS pressure,
        coalesce(h, CASE WHEN h_pv IS NULL THEN h_nv WHEN h_nv IS NULL THEN h_pv WHEN h_nt = h_pt THEN h_pv
                         ELSE h_pv + (h_nv - h_pv) * (e - h_pt) / (h_nt - h_pt) END) AS humidity,
        coalesce(w, CASE WHEN w_pv IS NULL THEN w_nv WHEN w_nv IS NULL THEN w_pv WHEN w_nt = w_pt THEN w_pv
                         ELSE w_pv + (w_nv - w_pv) * (e - w_pt) / (w_nt - w_pt) END) AS wind_speed,
        coalesce(c, CASE WHEN c_pv IS NULL THEN c_nv WHEN c_nv IS NULL THEN c_pv WHEN c_nt = c_pt THEN c_pv
                         ELSE c_pv + (c_nv - c_pv) * (e - c_pt) / (c_nt - c_pt) END) AS clouds_all
    FROM weather_neighbours
)
"""

CLEAN_WEATHER_SQL = "WITH" + CLEAN_WEATHER_CTE + "SELECT * FROM clean_weather"

BUILD_SOURCE_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listed_order) AS INTEGER) AS source_id,
       source_name,
       coalesce(is_renewable, false) AS is_renewable
FROM source_catalog
WHERE source_name IS NOT NULL
"""

BUILD_CITY_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY site_id) AS INTEGER) AS city_id,
       city_name, area_code,
       CAST(latitude AS DECIMAL(8, 5)) AS latitude,
       CAST(longitude AS DECIMAL(8, 5)) AS longitude
FROM weather_sites
"""

# Per-city statistics of the cleaned weather.
CITY_WEATHER_MEANS_SQL = (
    "WITH"
    + CLEAN_WEATHER_CTE
    + """
SELECT city_name, count(*) AS n_rows, avg(temp) AS temp, avg(pressure) AS pressure,
       avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all
FROM clean_weather GROUP BY city_name
"""
)

NATIONAL_WEATHER_MEAN_SQL = (
    "WITH"
    + CLEAN_WEATHER_CTE
    + """
SELECT ts, count(*) AS n_cities, avg(temp) AS temp, avg(pressure) AS pressure,
       avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(clouds_all) AS clouds_all
FROM clean_weather GROUP BY ts
"""
)

# Cleaned generation: the catalogued generation columns unpivoted with nulls
# kept, then time interpolation per (area, source).
CLEAN_GENERATION_CTE = """
gen_parsed AS (
    SELECT DISTINCT * EXCLUDE (time), timezone('UTC', CAST(time AS TIMESTAMPTZ)) AS ts
    FROM (SELECT area_code, time, COLUMNS('^generation_') FROM energy_hourly)
),
gen_long AS (
    SELECT g.area_code, g.ts, c.source_name, CASE WHEN isnan(g.v) THEN NULL ELSE g.v END AS v
    FROM (SELECT * FROM gen_parsed UNPIVOT INCLUDE NULLS (v FOR csv_header IN (COLUMNS('^generation_')))) g
    JOIN source_catalog c ON c.csv_header = g.csv_header AND c.source_name IS NOT NULL
),
gen_neighbours AS (
    SELECT *, epoch(ts) AS e,
        last_value(CASE WHEN v IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS pt,
        last_value(v IGNORE NULLS) OVER bk AS pv,
        first_value(CASE WHEN v IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS nt,
        first_value(v IGNORE NULLS) OVER fw AS nv
    FROM gen_long
    WINDOW bk AS (PARTITION BY area_code, source_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           fw AS (PARTITION BY area_code, source_name ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
clean_generation AS (
    SELECT area_code, ts, source_name,
        coalesce(v, CASE WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv WHEN nt = pt THEN pv
                         ELSE pv + (nv - pv) * (e - pt) / (nt - pt) END) AS generation_mw
    FROM gen_neighbours
)
"""

CLEAN_ENERGY_GENERATION_SQL = "WITH" + CLEAN_GENERATION_CTE + "SELECT * FROM clean_generation"

SOURCE_SHARES_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + """
, totals AS (
    SELECT g.source_name, sum(g.generation_mw) AS total_mw
    FROM clean_generation g SEMI JOIN stored_demand d ON g.area_code = d.area_code AND g.ts = d.ts
    GROUP BY g.source_name
)
SELECT source_name, total_mw,
       CASE WHEN sum(total_mw) OVER () <> 0 THEN 100 * total_mw / sum(total_mw) OVER () END AS pct
FROM totals
"""
)

GENERATION_MIX_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + """
, flagged AS (
    SELECT coalesce(c.is_renewable, false) AS is_renewable,
           sum(CAST(round(g.generation_mw, 2) AS DECIMAL(20, 2))) AS mw
    FROM clean_generation g
    SEMI JOIN stored_demand d ON g.area_code = d.area_code AND g.ts = d.ts
    JOIN source_catalog c ON c.source_name = g.source_name
    GROUP BY ALL
)
SELECT is_renewable,
       CAST(round(mw / 1000000, 2) AS DOUBLE) AS total_twh,
       CAST(round(100 * mw / sum(mw) OVER (), 1) AS DOUBLE) AS pct_of_total
FROM flagged
"""
)

WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_WEATHER_CTE
    + """
SELECT 'demand' AS table_name, 'load_null' AS rule, area_code, ts, CAST(NULL AS VARCHAR) AS item
FROM clean_demand WHERE total_load_actual IS NULL
UNION ALL
SELECT 'weather',
       CASE WHEN s.city_name IS NULL THEN 'unknown_city' WHEN s.area_code IS NULL THEN 'no_area'
            ELSE 'no_demand_hour' END,
       s.area_code, w.ts, w.city_name
FROM clean_weather w
LEFT JOIN weather_sites s ON s.city_name = w.city_name
LEFT JOIN stored_demand d ON d.area_code = s.area_code AND d.ts = w.ts
WHERE s.city_name IS NULL OR s.area_code IS NULL OR d.area_code IS NULL
"""
)

LOAD_HISTOGRAM_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + """
, s AS (
    SELECT area_code, min(total_load_actual) AS lo, max(total_load_actual) AS hi, count(total_load_actual) AS n
    FROM clean_demand WHERE total_load_actual IS NOT NULL GROUP BY area_code
), g AS (
    SELECT c.area_code, c.total_load_actual AS x, s.lo, s.hi, (s.hi - s.lo) / 60 AS w,
           CAST(floor((c.total_load_actual - s.lo) / ((s.hi - s.lo) / 60)) AS INTEGER) + 1 AS guess
    FROM clean_demand c JOIN s USING (area_code)
    WHERE c.total_load_actual IS NOT NULL AND s.lo < s.hi
), b AS (
    SELECT area_code, lo, hi, w,
           least(greatest(CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
                               WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END, 1), 60) AS bin
    FROM g
), counts AS (SELECT area_code, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT area_code, lo, hi, (hi - lo) / 60 AS w, unnest(range(1, 61)) AS bin FROM s WHERE lo < hi)
SELECT grid.area_code, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS lo,
       CASE WHEN grid.bin = 60 THEN hi ELSE lo + grid.bin * w END AS hi, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts ON counts.area_code = grid.area_code AND counts.bin = grid.bin
UNION ALL
SELECT area_code, 1, lo, hi, n FROM s WHERE lo = hi
"""
)

MONTHLY_MIX_BY_AREA_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + """
, mix AS (
    SELECT g.area_code, date_trunc('month', g.ts) AS month, coalesce(c.is_renewable, false) AS is_renewable,
           sum(g.generation_mw) AS total_mwh
    FROM clean_generation g
    SEMI JOIN stored_demand d ON g.area_code = d.area_code AND g.ts = d.ts
    JOIN source_catalog c ON c.source_name = g.source_name
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(total_mwh) OVER (PARTITION BY area_code, month) <> 0
               THEN 100 * total_mwh / sum(total_mwh) OVER (PARTITION BY area_code, month) END AS pct
FROM mix
"""
)

RENEWABLES_PRICE_CORRELATION_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + """
, r AS (
    SELECT area_code, ts,
           max(CASE WHEN source_name = 'solar' THEN generation_mw END)
           + max(CASE WHEN source_name = 'wind_onshore' THEN generation_mw END) AS renewables
    FROM clean_generation WHERE source_name IN ('solar', 'wind_onshore') GROUP BY ALL
), pairs AS (
    SELECT d.area_code, r.renewables AS x, d.price_actual AS y
    FROM clean_demand d LEFT JOIN r ON r.area_code = d.area_code AND r.ts = d.ts
), agg AS (
    SELECT area_code,
           count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
           covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS cv,
           stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
           stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
    FROM pairs GROUP BY area_code
)
SELECT area_code, n_pairs, CASE WHEN n_pairs >= 2 AND sx <> 0 AND sy <> 0 THEN cv / (sx * sy) END AS correlation
FROM agg
"""
)
