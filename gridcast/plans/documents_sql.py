"""Reference SQL (DuckDB dialect) for the questions on the document store."""

_DOCS = """
docs AS (
    SELECT _id, area_code, timezone('UTC', "timestamp") AS ts, demand, generation, weather
    FROM hourly_documents
)
"""

LATEST_DOCUMENT_SQL = (
    "WITH"
    + _DOCS
    + """
SELECT _id, area_code, ts AS "timestamp", demand, generation, weather FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC, _id) AS rn FROM docs
) WHERE rn = 1
"""
)

DOCUMENTS_IN_RANGE_SQL = (
    "WITH"
    + _DOCS
    + """
SELECT area_code, _id, ts AS "timestamp", demand.total_load_actual AS total_load_actual FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts, _id) AS rn FROM docs
    WHERE ts BETWEEN TIMESTAMP '2022-06-01 00:00:00' AND TIMESTAMP '2022-06-01 23:00:00'
) WHERE rn <= 10
"""
)

DOCUMENT_MONTHLY_SUMMARY_SQL = (
    "WITH"
    + _DOCS
    + """
SELECT area_code, month, round_even(avg_load, 0) AS avg_load_mw, round_even(avg_price, 2) AS avg_price, n_docs FROM (
    SELECT area_code, strftime(ts, '%Y-%m') AS month,
           avg(demand.total_load_actual) AS avg_load, avg(demand.price_actual) AS avg_price, count(*) AS n_docs,
           row_number() OVER (PARTITION BY area_code ORDER BY strftime(ts, '%Y-%m')) AS rn
    FROM docs GROUP BY area_code, strftime(ts, '%Y-%m')
) WHERE rn <= 12
"""
)

CITY_TEMPERATURES_SQL = (
    "WITH"
    + _DOCS
    + """
, entries AS (SELECT unnest(weather, recursive := true) FROM docs)
SELECT city, round_even(avg("temp"), 2) AS avg_temp_c, count(*) AS n_entries
FROM entries GROUP BY city
"""
)

DOCUMENT_PEAKS_SQL = (
    "WITH"
    + _DOCS
    + """
SELECT area_code, CAST(rn AS INTEGER) AS rank, _id, ts AS "timestamp", total_load_actual FROM (
    SELECT area_code, _id, ts, demand.total_load_actual AS total_load_actual,
           row_number() OVER (PARTITION BY area_code ORDER BY demand.total_load_actual DESC, ts, _id) AS rn
    FROM docs WHERE demand.total_load_actual IS NOT NULL
) WHERE rn <= 5
"""
)
