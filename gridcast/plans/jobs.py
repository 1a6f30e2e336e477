"""Named jobs: each takes a SparkSession and the folder of raw exports.

Every job reads the exports it needs (see :class:`GridTables`), builds one
DataFrame plan and returns it.  Jobs whose product is a stored table write it
to a fresh folder under the cluster's shared checkpoint directory and return
the table read back, which also cuts the lineage of the plan that built it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.changes import version_history
from gridcast.plans import analysis, changes, cleaning, deliveries, documents, features, forecasting, relational, scoring, sync
from gridcast.plans.inputs import GridTables, files_state
from gridcast.plans.relational import utc
from gridcast.plans.warehouse import (
    CITIES_SCHEMA,
    SOURCES_SCHEMA,
    Warehouse,
    load_warehouse,
)
from gridcast.session import ensure_checkpoint_dir, ensure_utc, new_run_dir, shared_dir
from gridcast.sources.tables import ENERGY_MEASURES, read_documents, write_documents, write_json_lines, write_table

# Fixed parameters of the standard reports.
REPORT_DAY = (utc("2022-06-01 00:00"), utc("2022-06-01 23:00"))
REPORT_WEEK = (utc("2022-03-01 00:00"), utc("2022-03-07 23:00"))
PAGE_SKIP, PAGE_LIMIT = 200, 100


_WAREHOUSES: dict = {}


def _inputs(spark: SparkSession, root: str) -> tuple:
    """What staged tables and models of ``root`` are kept under: the session, the folder and the
    state of its files, so replaced exports are read anew."""
    return spark.sparkContext.applicationId, root, files_state(spark, root)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The staged warehouse of ``root`` for this session: shared tables are
    derived once and checkpointed, then reused by every later question."""
    key = _inputs(spark, root)
    if key not in _WAREHOUSES:
        ensure_checkpoint_dir(spark)
        _WAREHOUSES[key] = Warehouse(GridTables(ensure_utc(spark), root), stage=True)
    return _WAREHOUSES[key]


def written(spark: SparkSession, df: DataFrame, name: str, schema=None) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back."""
    path = write_table(df, new_run_dir(spark, name), schema)
    return spark.read.parquet(path)


# Cleaning and modelling ---------------------------------------------------


def clean_energy_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the cleaned demand table."""
    return written(spark, warehouse(spark, root).clean_demand, "clean_demand")


def clean_energy_generation_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the cleaned long generation table."""
    return written(spark, warehouse(spark, root).clean_generation, "clean_generation")


def clean_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the cleaned weather table."""
    return written(spark, warehouse(spark, root).clean_weather, "clean_weather")


def weather_by_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather cleaned the exploratory way (untrimmed names, positional fill)."""
    return cleaning.weather_by_position(GridTables(ensure_utc(spark), root).weather)


def source_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the sources table."""
    return written(spark, warehouse(spark, root).sources, "sources", SOURCES_SCHEMA)


def city_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate and write the cities table."""
    return written(spark, warehouse(spark, root).cities, "cities", CITIES_SCHEMA)


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows that break a key, not-null or reference rule."""
    return warehouse(spark, root).violations


def load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the five tables, the documents and the quarantine; report counts."""
    return load_warehouse(GridTables(ensure_utc(spark), root), new_run_dir(spark, "warehouse"))


def nest_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the nested hourly documents."""
    path = write_documents(warehouse(spark, root).documents, new_run_dir(spark, "documents"))
    return read_documents(spark, path)


def _delivered(spark: SparkSession, root: str, run: str) -> tuple[DataFrame, dict[str, str]]:
    """The lines of all delivered files, read once, with the broken ones also in a quarantine folder."""
    raw = GridTables(ensure_utc(spark), root)
    sources = deliveries.source_columns(raw.catalog)
    lines = written_to(spark, deliveries.delivered_lines(raw.deliveries, [*ENERGY_MEASURES, *sources.values()]), f"{run}/lines")
    write_table(deliveries.quarantined(lines), f"{run}/quarantine")
    return lines, sources


def import_csv_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return one clean record per area and hour from the delivered CSV files."""
    run = new_run_dir(spark, "csv-deliveries")
    return written_to(spark, deliveries.hourly_records(*_delivered(spark, root, run)), f"{run}/hourly")


def refresh_from_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Write demand and generation with the delivered values in place; return every value that changed."""
    run, wh = new_run_dir(spark, "refreshed"), warehouse(spark, root)
    lines, sources = _delivered(spark, root, run)
    changed = written_to(spark, deliveries.corrections(lines, sources, wh.demand, wh.generation), f"{run}/changes")
    for name, table in zip(("demand", "generation"), deliveries.refreshed(changed, wh.demand, wh.generation), strict=True):
        write_table(table, f"{run}/{name}")
    return changed


# Relational questions -----------------------------------------------------


def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.latest_snapshot(warehouse(spark, root))


def demand_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.demand_in_range(warehouse(spark, root), *REPORT_DAY, limit=10)


def monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.monthly_summary(warehouse(spark, root), 12)


def generation_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.generation_mix(warehouse(spark, root))


def peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.peak_hours_with_weather(warehouse(spark, root), 5)


def list_records_page_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.list_records_page(warehouse(spark, root), PAGE_SKIP, PAGE_LIMIT)


def latest_record_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.latest_record(warehouse(spark, root))


def record_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.record_lookup(warehouse(spark, root))


def records_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.records_in_range(warehouse(spark, root), *REPORT_WEEK)


def records_at_latest_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.records_at_latest_hour(warehouse(spark, root))


# Document questions -------------------------------------------------------


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return GridTables(ensure_utc(spark), root).documents


def latest_document_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.latest_document(_docs(spark, root))


def documents_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.documents_in_range(_docs(spark, root), *REPORT_DAY, limit=10)


def document_monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_monthly_summary(_docs(spark, root), 12)


def city_temperatures_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.city_temperatures(_docs(spark, root))


def document_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_peaks(_docs(spark, root), 5)


def export_documents_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as a JSON line and return (_id, json)."""
    out = documents.document_json(_docs(spark, root))
    path = new_run_dir(spark, "documents-json")
    out.write.mode("overwrite").parquet(path + "/by_id")
    write_json_lines(spark.read.parquet(path + "/by_id"), "json", path + "/lines")
    return spark.read.parquet(path + "/by_id")


# Exploration --------------------------------------------------------------

VOLATILITY_SLICE = (utc("2022-01-01 00:00"), utc("2022-02-28 23:00"))


def analysis_table_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.analysis_table(warehouse(spark, root))


def describe_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.describe_measures(warehouse(spark, root))


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    raw = GridTables(ensure_utc(spark), root)
    return analysis.raw_null_profile(raw.energy, raw.weather)


def weather_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.weather_duplicate_rows(GridTables(ensure_utc(spark), root).weather)


def series_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.series_coverage(warehouse(spark, root))


def city_weather_means_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.city_weather_means(warehouse(spark, root))


def national_weather_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.national_weather_mean(warehouse(spark, root))


def daily_load_means_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.daily_load_means(warehouse(spark, root))


def seasonal_load_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.seasonal_load_profile(warehouse(spark, root))


def load_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_histogram(warehouse(spark, root), 60)


def load_skewness_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_skewness(warehouse(spark, root))


def weather_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.weather_box_stats(GridTables(ensure_utc(spark), root).weather)


def load_temperature_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_temperature_correlation(warehouse(spark, root))


def load_by_temperature_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_by_temperature_bins(warehouse(spark, root), 30)


def monthly_load_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.monthly_load_trend(warehouse(spark, root))


def regularize_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.regularize_hourly(warehouse(spark, root))


def rolling_mean_load_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.rolling_mean_load(warehouse(spark, root), 24)


def load_autocorrelation_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_autocorrelation(warehouse(spark, root), 192)


def volatility_reduction_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.volatility_reduction(warehouse(spark, root), *VOLATILITY_SLICE, n=24)


def source_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.source_shares(warehouse(spark, root))


def generation_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.generation_wide(warehouse(spark, root))


def area_daily_report_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.area_daily_report(warehouse(spark, root))


def renewables_price_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.renewables_price_correlation(warehouse(spark, root))


def monthly_mix_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.monthly_mix_by_area(warehouse(spark, root))


def store_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.store_divergence(warehouse(spark, root))


def approx_load_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_load_percentiles(warehouse(spark, root))


def approx_city_hour_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_city_hour_counts(GridTables(ensure_utc(spark), root).weather)


def measures_as_float_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.measures_as_float(GridTables(ensure_utc(spark), root).weather)


# Forecasting inputs -------------------------------------------------------

HOLDOUT_START = utc("2022-07-01 00:00")


def build_features_job(spark: SparkSession, root: str) -> DataFrame:
    return features.build_features(warehouse(spark, root))


def sequence_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return features.sequence_windows(warehouse(spark, root))


def training_split(spark: SparkSession, root: str) -> features.Split:
    return features.split_by_time(features.build_features(warehouse(spark, root)), HOLDOUT_START)


def standardize_features_job(spark: SparkSession, root: str) -> DataFrame:
    return features.scaler_stats(training_split(spark, root).train)


def expanding_folds_job(spark: SparkSession, root: str) -> DataFrame:
    train = training_split(spark, root).train.checkpoint()
    return features.fold_summary(train, features.expanding_folds(train))


def persistence_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return features.persistence_baseline(warehouse(spark, root), HOLDOUT_START)


# Record changes -----------------------------------------------------------


def validate_change_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests; rejected ones are also written to a quarantine folder."""
    typed = changes.validate_change_payloads(GridTables(ensure_utc(spark), root).changes)
    out = written(spark, typed, "change-payloads")
    write_table(out.where("reject_reason is not null"), new_run_dir(spark, "change-quarantine"))
    return out


_APPLIED: dict = {}


def _relational_applied(spark: SparkSession, root: str):
    key = ("relational", _inputs(spark, root))
    if key not in _APPLIED:
        _APPLIED[key] = _apply_relational(spark, root)
    return _APPLIED[key]


def _apply_relational(spark: SparkSession, root: str):
    wh = warehouse(spark, root)
    applied = changes.apply_relational_changes(wh.demand, wh.raw.changes)
    run = new_run_dir(spark, "relational-changes")
    statuses = written_to(spark, applied.statuses, f"{run}/statuses")
    removed = written_to(spark, applied.removed_keys, f"{run}/removed_keys")
    table = written_to(spark, applied.table, f"{run}/demand")
    written_to(spark, changes.cascade(wh.generation, removed), f"{run}/generation")
    written_to(spark, changes.cascade(wh.weather_observations, removed), f"{run}/weather_observations")
    return changes.Applied(statuses, table, removed, applied.events)


def written_to(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def relational_change_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return _relational_applied(spark, root).statuses


def relational_records_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return _relational_applied(spark, root).table


def record_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every stored demand record through the change log."""
    events = _relational_applied(spark, root).events
    return version_history(warehouse(spark, root).demand, events, ["area_code", "ts"], ENERGY_MEASURES)


def sync_document_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the documents that match the demand records after both stores took their changes."""
    records, docs = _relational_applied(spark, root), documents_after_changes_job(spark, root)
    synced = sync.synced_documents(records.table, docs, warehouse(spark, root).documents, records.removed_keys)
    return read_documents(spark, write_documents(synced, new_run_dir(spark, "synced-documents")))


def _document_applied(spark: SparkSession, root: str):
    key = ("document", _inputs(spark, root))
    if key not in _APPLIED:
        _APPLIED[key] = _apply_documents(spark, root)
    return _APPLIED[key]


def _apply_documents(spark: SparkSession, root: str):
    raw = GridTables(ensure_utc(spark), root)
    applied = changes.apply_document_changes(raw.documents, raw.changes)
    run = new_run_dir(spark, "document-changes")
    statuses = written_to(spark, applied.statuses, f"{run}/statuses")
    docs = read_documents(spark, write_documents(applied.table, f"{run}/documents"))
    return statuses, docs


def document_change_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return _document_applied(spark, root)[0]


def documents_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return _document_applied(spark, root)[1]


# Models -------------------------------------------------------------------

_FITTED: dict = {}


def forecast_data(spark: SparkSession, root: str) -> forecasting.ForecastData:
    """Training and test rows of ``root``, built once per session."""
    key = ("data", _inputs(spark, root))
    if key not in _FITTED:
        _FITTED[key] = forecasting.ForecastData(warehouse(spark, root), HOLDOUT_START)
    return _FITTED[key]


def _tuned_forest(spark: SparkSession, root: str):
    key = ("forest", _inputs(spark, root))
    if key not in _FITTED:
        _FITTED[key] = forecasting.tune_forest(forecast_data(spark, root))
    return _FITTED[key]


def _tuned_booster(spark: SparkSession, root: str):
    key = ("booster", _inputs(spark, root))
    if key not in _FITTED:
        _FITTED[key] = forecasting.tune_booster(forecast_data(spark, root))
    return _FITTED[key]


def model_dir(spark: SparkSession, root: str) -> str:
    """Where the next-hour model trained on the present files of ``root`` is saved."""
    import hashlib

    return shared_dir(spark, "models/next-hour-" + hashlib.sha1(f"{root} {files_state(spark, root)}".encode()).hexdigest()[:16])


def linear_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.linear_forecast(forecast_data(spark, root))


def ridge_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.ridge_forecast(forecast_data(spark, root))


def knn_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.knn_forecast(forecast_data(spark, root))


def forest_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forest_forecast(forecast_data(spark, root), _tuned_forest(spark, root))


def forest_feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    rows = forecasting.forest_feature_importance(_tuned_forest(spark, root)[1])
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.compare_models(
        forecast_data(spark, root), _tuned_forest(spark, root), _tuned_booster(spark, root)
    )


def train_forecaster_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.train_forecaster(forecast_data(spark, root), model_dir(spark, root), _tuned_booster(spark, root))


def _saved_forecaster(spark: SparkSession, root: str):
    """The saved model with its metadata, trained and saved first if absent."""
    path = model_dir(spark, root)
    try:
        return forecasting.load_forecaster(spark, path)
    except FileNotFoundError:
        forecasting.train_forecaster(forecast_data(spark, root), path, _tuned_booster(spark, root))
        return forecasting.load_forecaster(spark, path)


def forecast_next_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the hour after each area's latest record with the saved model."""
    return forecasting.forecast_next_hour(warehouse(spark, root), *_saved_forecaster(spark, root))


def forecast_next_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the 24 hours after each area's latest record with the saved model."""
    return forecasting.forecast_next_day(warehouse(spark, root), *_saved_forecaster(spark, root))


# Streams ------------------------------------------------------------------


def stream_energy_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the energy export as a stream; return the demand table it built."""
    from gridcast.streaming import jobs as streams

    run = new_run_dir(spark, "stream-energy")
    streams.ingest_energy(ensure_utc(spark), f"{root.rstrip('/')}/energy_hourly*.parquet", run, f"{run}/_checkpoints")
    return spark.read.parquet(f"{run}/demand")


def stream_weather_hourly_means_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintain hourly city weather from the weather stream; return the result."""
    from gridcast.streaming import jobs as streams

    run = new_run_dir(spark, "stream-weather")
    streams.weather_hourly_means(
        ensure_utc(spark), f"{root.rstrip('/')}/weather_hourly*.parquet", f"{run}/means", f"{run}/_checkpoint"
    )
    return streams.latest_by_batch(spark, f"{run}/means", ["city", "ts"])


def stream_live_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the next hour after every streamed reading of the holdout; return forecasts and what happened."""
    from gridcast.streaming import jobs as streams

    run = new_run_dir(spark, "stream-forecasts")
    streams.live_forecasts(
        ensure_utc(spark), f"{root.rstrip('/')}/energy_hourly*.parquet", run, f"{run}/_checkpoint", *_saved_forecaster(spark, root), since=HOLDOUT_START
    )
    return streams.latest_by_batch(spark, f"{run}/forecasts", ["area_code", "made_at"])


def stream_record_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change log as a stream to stored demand; return the table."""
    from gridcast.streaming import jobs as streams

    run = new_run_dir(spark, "stream-changes")
    stored = f"{run}/stored_demand"
    write_table(warehouse(spark, root).demand, stored)
    streams.apply_change_stream(
        ensure_utc(spark), f"{root.rstrip('/')}/record_changes*.parquet", stored, f"{run}/out", f"{run}/_checkpoint"
    )
    wh, removed = warehouse(spark, root), streams.removed_keys(spark, f"{run}/out")
    write_table(changes.cascade(wh.generation, removed), f"{run}/generation")
    write_table(changes.cascade(wh.weather_observations, removed), f"{run}/weather_observations")
    return streams.current_demand(spark, stored, f"{run}/out")


# Supplied-model scoring ---------------------------------------------------


def score_dense_network_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the holdout rows with the stored dense network."""
    data = forecast_data(spark, root)
    scaling = {r["column_name"]: (r["mean"], r["sd"]) for r in features.scaler_stats(data.train).collect()}
    network = scoring.dense_relu(scoring.dense_layers(GridTables(spark, root).networks))
    scored = scoring.score_dense(data.test, network, scaling)
    return scored.select("area_code", "ts", F.col(features.TARGET).alias("actual"), "prediction")


def score_sequence_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the 24-hour sequences of the holdout with the stored recurrent network."""
    wh = warehouse(spark, root)
    means, sds = scoring.signal_scaling(features.sequence_rows(wh), HOLDOUT_START)
    holdout = features.sequence_windows(wh).where(F.col("ts") >= F.lit(HOLDOUT_START))
    network = scoring.lstm(scoring.lstm_weights(GridTables(spark, root).networks))
    return scoring.score_sequences(holdout, network, means, sds).select("area_code", "ts", F.col("target").alias("actual"), "prediction")


def hourly_profile_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.hourly_profile_by_month(warehouse(spark, root))


def price_by_renewables_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.price_by_renewables_bins(warehouse(spark, root))


def published_forecast_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.published_forecast_errors(GridTables(ensure_utc(spark), root).energy)


def reserve_requirement_job(spark: SparkSession, root: str) -> DataFrame:
    """Reserves from the forecast errors before the holdout, checked on the holdout."""
    return analysis.reserve_requirement(GridTables(ensure_utc(spark), root).energy, HOLDOUT_START)


def gap_filling_error_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.gap_filling_error(warehouse(spark, root))


def merit_order_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.merit_order_effect(warehouse(spark, root))


def weather_gap_report_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis.weather_gap_report(GridTables(ensure_utc(spark), root).weather)


def forecast_residuals_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.residuals_by_hour(
        forecast_data(spark, root), _tuned_forest(spark, root), _tuned_booster(spark, root)
    )
