"""Each job agrees with an independent DuckDB statement of its result, on the
smallest scale and on the copy with nulls, repeats and repeated keys."""

import duckdb
import pytest

from gridcast.plans import analysis_sql, analysis_table_sql, cleaning_sql, documents_sql, jobs, relational_sql
from gridcast.sources.tables import RAW_TABLES

from conftest import assert_same_rows

CASES = [
    ("clean_energy_demand", jobs.clean_energy_demand_job, cleaning_sql.CLEAN_ENERGY_DEMAND_SQL, ["area_code", "ts"], 1e-6),
    ("clean_weather", jobs.clean_weather_job, cleaning_sql.CLEAN_WEATHER_SQL, ["city_name", "ts"], 0.011),
    ("clean_energy_generation", jobs.clean_energy_generation_job, cleaning_sql.CLEAN_ENERGY_GENERATION_SQL, ["area_code", "ts", "source_name"], 1e-6),
    ("source_shares", jobs.source_shares_job, cleaning_sql.SOURCE_SHARES_SQL, ["source_name"], 1e-6),
    ("generation_mix", jobs.generation_mix_job, cleaning_sql.GENERATION_MIX_SQL, ["is_renewable"], 0.11),
    ("warehouse_constraint_violations", jobs.constraint_violations_job, cleaning_sql.WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL, ["table_name", "rule", "area_code", "ts", "item"], 0),
    ("load_histogram", jobs.load_histogram_job, cleaning_sql.LOAD_HISTOGRAM_SQL, ["area_code", "bin"], 1e-6),
    ("monthly_mix_by_area", jobs.monthly_mix_by_area_job, cleaning_sql.MONTHLY_MIX_BY_AREA_SQL, ["area_code", "month", "is_renewable"], 1e-6),
    ("renewables_price_correlation", jobs.renewables_price_correlation_job, cleaning_sql.RENEWABLES_PRICE_CORRELATION_SQL, ["area_code"], 1e-9),
    ("analysis_table", jobs.analysis_table_job, analysis_table_sql.ANALYSIS_TABLE_SQL, ["area_code", "ts"], 1e-6),
    ("load_temperature_correlation", jobs.load_temperature_correlation_job, analysis_table_sql.LOAD_TEMPERATURE_CORRELATION_SQL, ["area_code"], 1e-9),
    ("area_daily_report", jobs.area_daily_report_job, analysis_table_sql.AREA_DAILY_REPORT_SQL, ["area_code", "day"], 1e-6),
    ("build_source_dimension", jobs.source_dimension_job, cleaning_sql.BUILD_SOURCE_DIMENSION_SQL, ["source_id"], 0),
    ("build_city_dimension", jobs.city_dimension_job, cleaning_sql.BUILD_CITY_DIMENSION_SQL, ["city_id"], 0),
    ("city_weather_means", jobs.city_weather_means_job, cleaning_sql.CITY_WEATHER_MEANS_SQL, ["city_name"], 0.011),
    ("national_weather_mean", jobs.national_weather_mean_job, cleaning_sql.NATIONAL_WEATHER_MEAN_SQL, ["ts"], 0.011),
    ("latest_snapshot", jobs.latest_snapshot_job, relational_sql.LATEST_SNAPSHOT_SQL, ["area_code"], 0.011),
    ("peak_hours_with_weather", jobs.peak_hours_job, relational_sql.PEAK_HOURS_WITH_WEATHER_SQL, ["area_code", "rank"], 0.011),
    ("demand_in_range", jobs.demand_in_range_job, relational_sql.DEMAND_IN_RANGE_SQL, ["area_code", "ts"], 0.011),
    ("monthly_summary", jobs.monthly_summary_job, relational_sql.MONTHLY_SUMMARY_SQL, ["area_code", "month"], 1.0),
    ("list_records_page", jobs.list_records_page_job, relational_sql.LIST_RECORDS_PAGE_SQL, ["position"], 0.011),
    ("latest_record", jobs.latest_record_job, relational_sql.LATEST_RECORD_SQL, ["area_code"], 0.011),
    ("records_in_range", jobs.records_in_range_job, relational_sql.RECORDS_IN_RANGE_SQL, ["area_code", "ts"], 0.011),
    ("records_at_latest_hour", jobs.records_at_latest_hour_job, relational_sql.RECORDS_AT_LATEST_HOUR_SQL, ["area_code"], 0.011),
    ("record_lookup", jobs.record_lookup_job, relational_sql.RECORD_LOOKUP_SQL, ["area_code", "ts"], 0.011),
    ("series_coverage", jobs.series_coverage_job, relational_sql.SERIES_COVERAGE_SQL, ["area_code"], 0),
    ("daily_load_means", jobs.daily_load_means_job, relational_sql.DAILY_LOAD_MEANS_SQL, ["area_code", "day"], 1e-6),
    ("seasonal_load_profile", jobs.seasonal_load_profile_job, relational_sql.SEASONAL_LOAD_PROFILE_SQL, ["area_code", "part", "value"], 1e-6),
    ("load_skewness", jobs.load_skewness_job, relational_sql.LOAD_SKEWNESS_SQL, ["area_code"], 1e-6),
    ("describe_measures", jobs.describe_measures_job, relational_sql.DESCRIBE_MEASURES_SQL, ["area_code", "measure"], 0.011),
    ("rolling_mean_load", jobs.rolling_mean_load_job, relational_sql.ROLLING_MEAN_LOAD_SQL, ["area_code", "ts"], 1e-6),
    ("document_monthly_summary", jobs.document_monthly_summary_job, documents_sql.DOCUMENT_MONTHLY_SUMMARY_SQL, ["area_code", "month"], 1.0),
    ("city_temperatures", jobs.city_temperatures_job, documents_sql.CITY_TEMPERATURES_SQL, ["city"], 0.011),
    ("document_peaks", jobs.document_peaks_job, documents_sql.DOCUMENT_PEAKS_SQL, ["area_code", "rank"], 0),
    ("documents_in_range", jobs.documents_in_range_job, documents_sql.DOCUMENTS_IN_RANGE_SQL, ["_id"], 0),
    ("weather_duplicate_rows", jobs.weather_duplicate_rows_job, analysis_sql.WEATHER_DUPLICATE_ROWS_SQL, ["city"], 0),
    ("weather_box_stats", jobs.weather_box_stats_job, analysis_sql.WEATHER_BOX_STATS_SQL, ["city", "measure"], 1e-6),
    ("measures_as_float", jobs.measures_as_float_job, analysis_sql.MEASURES_AS_FLOAT_SQL, ["obs_id"], 1e-3),
    ("monthly_load_trend", jobs.monthly_load_trend_job, analysis_sql.MONTHLY_LOAD_TREND_SQL, ["area_code"], 1e-4),
    ("store_divergence", jobs.store_divergence_job, analysis_sql.STORE_DIVERGENCE_SQL, ["area_code", "ts", "kind"], 0.011),
]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("which", ["sf0001", "odd_root"])
@pytest.mark.parametrize("name,job,sql,keys,atol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, job, sql, keys, atol):
    root = request.getfixturevalue(which)
    actual = job(spark, root).toPandas()
    expected = duck(root, sql)
    assert_same_rows(actual, expected, keys, atol=atol)
