"""Reference SQL (DuckDB dialect) for the analysis table and the questions on it."""

from gridcast.plans.cleaning_sql import CLEAN_DEMAND_CTE, CLEAN_GENERATION_CTE, CLEAN_WEATHER_CTE

_MEASURES = ("temp", "pressure", "humidity", "wind_speed", "clouds_all")


def _neighbour_columns(cols, part):
    out = []
    for c in cols:
        out.append(
            f"last_value(CASE WHEN a_{c} IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bk AS {c}_pt, "
            f"last_value(a_{c} IGNORE NULLS) OVER bk AS {c}_pv, "
            f"first_value(CASE WHEN a_{c} IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS {c}_nt, "
            f"first_value(a_{c} IGNORE NULLS) OVER fw AS {c}_nv"
        )
    return ",\n        ".join(out)


def _filled(c):
    return (
        f"coalesce(a_{c}, CASE WHEN {c}_pv IS NULL THEN {c}_nv WHEN {c}_nv IS NULL THEN {c}_pv "
        f"WHEN {c}_nt = {c}_pt THEN {c}_pv ELSE {c}_pv + ({c}_nv - {c}_pv) * (e - {c}_pt) / ({c}_nt - {c}_pt) END) AS {c}"
    )


# Each demand row with its area's mean city weather, remaining gaps filled by
# time interpolation per area.
ANALYSIS_CTE = (
    """
area_weather AS (
    SELECT s.area_code, w.ts, """
    + ", ".join(f"avg(w.{c}) AS a_{c}" for c in _MEASURES)
    + """
    FROM clean_weather w JOIN weather_sites s ON s.city_name = w.city_name
    WHERE s.area_code IS NOT NULL GROUP BY ALL
),
analysis_rows AS (
    SELECT d.*, """
    + ", ".join(f"aw.a_{c}" for c in _MEASURES)
    + """
    FROM clean_demand d LEFT JOIN area_weather aw ON aw.area_code = d.area_code AND aw.ts = d.ts
),
analysis_neighbours AS (
    SELECT *, epoch(ts) AS e,
        """
    + _neighbour_columns(_MEASURES, "area_code")
    + """
    FROM analysis_rows
    WINDOW bk AS (PARTITION BY area_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           fw AS (PARTITION BY area_code ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
analysis AS (
    SELECT area_code, ts, total_load_actual, price_actual, price_day_ahead, """
    + ", ".join(_filled(c) for c in _MEASURES)
    + """
    FROM analysis_neighbours
)
"""
)

_WITH = "WITH" + CLEAN_DEMAND_CTE + "," + CLEAN_WEATHER_CTE + "," + ANALYSIS_CTE

ANALYSIS_TABLE_SQL = _WITH + "SELECT * FROM analysis"

LOAD_TEMPERATURE_CORRELATION_SQL = (
    _WITH
    + """
, agg AS (
    SELECT area_code,
           count(*) FILTER (WHERE total_load_actual IS NOT NULL AND temp IS NOT NULL) AS n_pairs,
           covar_samp(total_load_actual, temp) AS cv,
           stddev_samp(total_load_actual) FILTER (WHERE temp IS NOT NULL) AS sx,
           stddev_samp(temp) FILTER (WHERE total_load_actual IS NOT NULL) AS sy
    FROM analysis GROUP BY area_code
)
SELECT area_code, n_pairs, CASE WHEN n_pairs >= 2 AND sx <> 0 AND sy <> 0 THEN cv / (sx * sy) END AS correlation
FROM agg
"""
)

AREA_DAILY_REPORT_SQL = (
    "WITH"
    + CLEAN_DEMAND_CTE
    + ","
    + CLEAN_WEATHER_CTE
    + ","
    + ANALYSIS_CTE
    + ","
    + CLEAN_GENERATION_CTE
    + """
, gen AS (
    SELECT g.area_code, g.ts, sum(g.generation_mw) AS total,
           sum(CASE WHEN c.is_renewable THEN g.generation_mw END) AS ren
    FROM clean_generation g JOIN source_catalog c ON c.source_name = g.source_name
    GROUP BY ALL
), rows AS (
    SELECT a.*, gen.total, gen.ren FROM analysis a LEFT JOIN gen USING (area_code, ts)
    WHERE a.total_load_actual IS NOT NULL
)
SELECT area_code, CAST(ts AS DATE) AS day, count(*) AS n_hours, avg(total_load_actual) AS mean_load,
       max(total_load_actual) AS peak_load, arg_min(ts, struct_pack(l := -total_load_actual, t := ts)) AS peak_ts,
       avg(temp) AS mean_temp,
       CASE WHEN sum(total) IS NOT NULL AND sum(total) <> 0 THEN 100 * coalesce(sum(ren), 0) / sum(total) END
         AS renewable_pct
FROM rows GROUP BY area_code, CAST(ts AS DATE)
"""
)
