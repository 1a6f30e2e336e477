"""Exploration of the cleaned series: profiles, distributions, correlations,
trends, autocorrelation and generation mix, per area or per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import hour_start, instant_with_offset, month_start, strip, to_utc, weekday
from gridcast.operators import stats
from gridcast.operators.lags import gap_errors, lagged_correlation
from gridcast.operators.series import (
    DEFAULT_BLOCK_HOURS,
    full_mean,
    interpolate,
    longest_run,
    positional_window,
    regularize,
    rolling_mean,
)
from gridcast.plans import cleaning
from gridcast.plans.warehouse import Warehouse
from gridcast.sources.joins import broadcast_if_small
from gridcast.sources.tables import ENERGY_MEASURES, WEATHER_MEASURES

LOAD = "total_load_actual"


def analysis_table(wh: Warehouse) -> DataFrame:
    """Every cleaned demand row with the unweighted mean weather of its area's
    cities at that hour, remaining weather gaps filled by time per area.

    Weather is reduced to one row per (area, hour) before it meets demand.
    """
    return wh.reuse("analysis_table", lambda: _analysis_table(wh))


def _analysis_table(wh: Warehouse) -> DataFrame:
    weather = (
        wh.clean_weather.join(wh.city_areas, "city_name", "inner")
        .groupBy("area_code", "ts")
        .agg(*[F.avg(m).alias(m) for m in WEATHER_MEASURES])
    )
    rows = wh.clean_demand.join(weather, ["area_code", "ts"], "left")
    filled = interpolate(rows, WEATHER_MEASURES, ["area_code"], "ts", "time", wh.block_hours)
    return filled.select("area_code", "ts", *ENERGY_MEASURES, *WEATHER_MEASURES)


def describe_measures(wh: Warehouse) -> DataFrame:
    """Per area and demand measure: n, mean, deviation, min, quartiles, max."""
    return stats.describe(wh.clean_demand, ["area_code"], ENERGY_MEASURES)


def raw_null_profile(energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Present and missing counts for every column of both raw exports."""
    return stats.null_profile(energy, "energy_hourly").unionByName(stats.null_profile(weather, "weather_hourly"))


def weather_duplicate_rows(weather: DataFrame) -> DataFrame:
    """Per trimmed city: rows, rows repeating an earlier row in every column
    but obs_id, and rows repeating an earlier (city, instant)."""
    cols = [c for c in weather.columns if c != "obs_id"]
    city = strip("city_name")
    exact = (
        weather.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(strip("city_name").alias("city"))
        .agg(F.sum("_n").alias("n_rows"), F.sum(F.col("_n") - 1).alias("n_exact_duplicates"))
    )
    keyed = (
        weather.groupBy(city.alias("city"), to_utc("dt_iso").alias("_ts"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("city")
        .agg(F.sum(F.col("_n") - 1).alias("n_key_duplicates"))
    )
    return exact.join(keyed, "city", "full").select(
        "city",
        F.col("n_rows").cast("long"),
        F.col("n_exact_duplicates").cast("long"),
        F.col("n_key_duplicates").cast("long"),
    )


def series_coverage(wh: Warehouse) -> DataFrame:
    """Per area: rows, first and last hour, whole hours expected between them
    and how many of those are missing."""
    d = wh.clean_demand
    secs = F.unix_seconds("ts")
    on_hour = F.when(secs % 3600 == 0, F.col("ts"))
    out = d.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(on_hour).alias("_on_hour"),
    )
    first_hour = F.ceil(F.unix_seconds("first_ts") / F.lit(3600))
    last_hour = F.floor(F.unix_seconds("last_ts") / F.lit(3600))
    expected = F.greatest(last_hour - first_hour + F.lit(1), F.lit(0)).cast("long")
    return out.select(
        "area_code",
        "n_rows",
        "first_ts",
        "last_ts",
        expected.alias("n_expected"),
        (expected - F.col("_on_hour")).cast("long").alias("n_missing"),
    )


def city_weather_means(wh: Warehouse) -> DataFrame:
    """Per city: rows and the mean of every cleaned measure."""
    return wh.clean_weather.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(m) for m in WEATHER_MEASURES]
    )


def national_weather_mean(wh: Warehouse) -> DataFrame:
    """Per hour: the number of cities and the unweighted mean of each measure."""
    return wh.clean_weather.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n_cities"), *[F.avg(m).alias(m) for m in WEATHER_MEASURES]
    )


def daily_load_means(wh: Warehouse) -> DataFrame:
    """Per area and UTC day with rows: hours, mean load and mean price."""
    return wh.clean_demand.groupBy("area_code", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(LOAD).alias("mean_load"), F.avg("price_actual").alias("mean_price")
    )


def seasonal_load_profile(wh: Warehouse) -> DataFrame:
    """Per area, mean load by hour of day, weekday (Monday = 0) and month, in
    one aggregation over (area, part, value)."""
    parts = F.array(
        F.struct(F.lit("hour").alias("part"), F.hour("ts").alias("value")),
        F.struct(F.lit("weekday").alias("part"), weekday("ts").alias("value")),
        F.struct(F.lit("month").alias("part"), F.month("ts").alias("value")),
    )
    rows = wh.clean_demand.select("area_code", LOAD, F.inline(parts))
    return rows.groupBy("area_code", "part", F.col("value").cast("int").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(LOAD).alias("mean_load")
    )


def hourly_profile_by_month(wh: Warehouse) -> DataFrame:
    """Per area, mean load by hour of day within each calendar month, both in UTC."""
    rows = wh.clean_demand.groupBy("area_code", F.month("ts").alias("month"), F.hour("ts").alias("hour"))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(LOAD).alias("mean_load"))


def load_histogram(wh: Warehouse, bins: int = 60) -> DataFrame:
    return stats.histogram(wh.clean_demand, ["area_code"], LOAD, bins)


def load_skewness(wh: Warehouse) -> DataFrame:
    s = stats.skewness(LOAD)
    return wh.clean_demand.groupBy("area_code").agg(s["n"].alias("n"), s["skew"].alias("skew"))


def weather_box_stats(weather: DataFrame) -> DataFrame:
    """Per trimmed city, box-plot numbers of raw pressure and wind speed, before
    any masking, repeats included."""
    long = weather.select(strip("city_name").alias("city"), "pressure", "wind_speed").unpivot(
        ["city"], ["pressure", "wind_speed"], "measure", "value"
    )
    return stats.box_stats(long, ["city", "measure"], "value")


def load_temperature_correlation(wh: Warehouse) -> DataFrame:
    p = stats.pearson(LOAD, "temp")
    return analysis_table(wh).groupBy("area_code").agg(p["n_pairs"].alias("n_pairs"), p["correlation"].alias("correlation"))


def load_by_temperature_bins(wh: Warehouse, bins: int = 30) -> DataFrame:
    return stats.binned_means(analysis_table(wh), ["area_code"], "temp", LOAD, bins)


def monthly_load_trend(wh: Warehouse) -> DataFrame:
    """Per area: least-squares trend of monthly mean load on the month index
    0..n-1 (months with rows only), per month and per year."""
    monthly = (
        wh.clean_demand.where(F.col(LOAD).isNotNull())
        .groupBy("area_code", month_start("ts").alias("month"))
        .agg(F.avg(LOAD).alias("mean_load"))
    )
    # One row per area and month: a window per area holds at most the span's months.
    indexed = monthly.withColumn("x", (F.row_number().over(Window.partitionBy("area_code").orderBy("month")) - 1).cast("double"))
    t = stats.linear_trend(indexed, ["area_code"], "x", "mean_load")
    return t.select(
        "area_code",
        F.col("n").alias("n_months"),
        F.col("slope").alias("slope_per_month"),
        (F.col("slope") * 12).alias("slope_per_year"),
        "intercept",
    )


def regularize_hourly(wh: Warehouse) -> DataFrame:
    """Per area, load on a gap-free hourly grid; ``filled`` marks hours not read."""
    return wh.reuse("regular_load", lambda: _regularize_hourly(wh))


def _regularize_hourly(wh: Warehouse) -> DataFrame:
    parsed = cleaning.parse_energy(wh.raw.energy, [LOAD])
    return regularize(parsed, LOAD, ["area_code"], "ts", "load", wh.block_hours).select(
        "area_code", "ts", "load", "filled"
    )


def rolling_mean_load(wh: Warehouse, n: int = 24) -> DataFrame:
    out = rolling_mean(wh.clean_demand, LOAD, n, ["area_code"], "ts", 0, "ma24", wh.block_hours)
    return out.select("area_code", "ts", LOAD, "ma24")


def load_autocorrelation(wh: Warehouse, max_lag: int = 192) -> DataFrame:
    """Per area and lag 1..max_lag, the Pearson correlation of the regular
    hourly load with itself shifted by that many rows, each side with its own
    mean.  Every lag appears; lags beyond the series give ``n_pairs`` 0.
    """
    return lagged_correlation(regularize_hourly(wh), "load", max_lag, ["area_code"], "ts", wh.block_hours)


def gap_filling_error(wh: Warehouse, gaps: Sequence[int] = (1, 3, 6, 12, 24, 48)) -> DataFrame:
    """Per area and length of gap, how far interpolated loads and the loads of a week before are
    from what was measured, had the hours of the gap been missing.

    Every stretch of measured hours counts as a gap if the hours around it and those a week
    before are measured too.
    """
    measured = ~F.col("filled") & F.col("load").isNotNull() & (F.abs("load") < F.lit(float("inf")))
    loads = regularize_hourly(wh).select("area_code", "ts", F.when(measured, F.col("load")).alias("load"))
    found = gap_errors(loads, "load", gaps, 168, ["area_code"], "ts", wh.block_hours)
    return found.select("area_code", "gap_hours", "n_gaps", "mae_interpolated", F.col("mae_earlier").alias("mae_week_before"))


def volatility_reduction(wh: Warehouse, start, end, n: int = 24) -> DataFrame:
    """Per area with hours in [start, end]: 100 (1 - sd(moving mean) / sd(load)),
    the moving mean taken over the slice only."""
    reg = regularize_hourly(wh).where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(end)))
    ma = positional_window(reg, lambda w: {"_ma": full_mean("load", n, w)}, n - 1, ["area_code"], "ts", wh.block_hours)
    out = ma.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_hours"), F.stddev_samp("_ma").alias("_sd_ma"), F.stddev_samp("load").alias("_sd")
    )
    pct = F.when(F.col("_sd") != 0, F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("_sd_ma"), F.col("_sd"))))
    return out.select("area_code", "n_hours", pct.alias("pct"))


def generation_of_demand_hours(wh: Warehouse) -> DataFrame:
    """Cleaned generation rows whose hour has a demand row with a load."""
    return wh.clean_generation.join(wh.demand_keys, ["area_code", "ts"], "left_semi")


def source_shares(wh: Warehouse) -> DataFrame:
    """Each source's total and its percentage of all generation."""
    totals = generation_of_demand_hours(wh).groupBy("source_name").agg(F.sum("generation_mw").alias("total_mw"))
    return stats.share_of_total(totals, "total_mw")


def source_names(wh: Warehouse) -> list[str]:
    """Source names in declaration order, from the fixed-size catalog."""
    rows = wh.sources.orderBy("source_id").select("source_name").collect()
    return [r["source_name"] for r in rows]


def generation_wide(wh: Warehouse) -> DataFrame:
    """Cleaned generation back in wide form, one column per source; a repeated
    (area, hour, source) fails the job."""
    names = source_names(wh)
    g = wh.clean_generation
    of = {s: F.col("source_name") == F.lit(s) for s in names}
    out = g.groupBy("area_code", "ts").agg(
        F.greatest(*[F.count_if(c) for c in of.values()], F.lit(0)).alias("_most"),
        *[F.max(F.when(c, F.col("generation_mw"))).alias(s) for s, c in of.items()],
    )
    guard = F.when(F.col("_most") > 1, F.raise_error(F.lit("repeated (area_code, ts, source_name)")))
    return out.where(guard.isNull()).select("area_code", "ts", *names)


def renewable_flags(wh: Warehouse) -> DataFrame:
    return broadcast_if_small(
        wh.raw.catalog.where(F.col("source_name").isNotNull()).select(
            "source_name", F.coalesce("is_renewable", F.lit(False)).alias("is_renewable")
        )
    )


def area_daily_report(wh: Warehouse) -> DataFrame:
    """Per area and UTC day: hours, mean and peak load (earliest peak hour),
    mean temperature and the renewable share of generation."""
    gen = (
        wh.clean_generation.join(renewable_flags(wh), "source_name", "inner")
        .groupBy("area_code", "ts")
        .agg(
            F.sum("generation_mw").alias("_all"),
            F.sum(F.when(F.col("is_renewable"), F.col("generation_mw"))).alias("_ren"),
        )
    )
    rows = analysis_table(wh).where(F.col(LOAD).isNotNull()).join(gen, ["area_code", "ts"], "left")
    peak = F.max(F.struct(F.col(LOAD).alias("load"), (-F.unix_micros("ts")).alias("neg_ts")))
    out = rows.groupBy("area_code", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(LOAD).alias("mean_load"),
        peak.alias("_peak"),
        F.avg("temp").alias("mean_temp"),
        F.sum("_ren").alias("_ren"),
        F.sum("_all").alias("_all"),
    )
    renewable_pct = F.when(
        F.col("_all").isNotNull() & (F.col("_all") != 0),
        F.try_divide(F.lit(100.0) * F.coalesce(F.col("_ren"), F.lit(0.0)), F.col("_all")),
    )
    return out.select(
        "area_code",
        "day",
        "n_hours",
        "mean_load",
        F.col("_peak.load").alias("peak_load"),
        F.timestamp_micros(-F.col("_peak.neg_ts")).alias("peak_ts"),
        "mean_temp",
        renewable_pct.alias("renewable_pct"),
    )


def with_renewables(wh: Warehouse, sources=("solar", "wind_onshore")) -> DataFrame:
    """Demand hours with the sum of some sources, null where one is missing."""
    picked = wh.clean_generation.where(F.col("source_name").isin(*sources))
    per_hour = picked.groupBy("area_code", "ts").agg(
        *[F.max(F.when(F.col("source_name") == s, F.col("generation_mw"))).alias(f"_{s}") for s in sources],
        *[F.count_if(F.col("source_name") == s).alias(f"_n_{s}") for s in sources],
    )
    total = None
    for s in sources:
        term = F.when(F.col(f"_n_{s}") > 0, F.col(f"_{s}"))
        total = term if total is None else total + term
    per_hour = per_hour.select("area_code", "ts", total.alias("renewables"))
    return wh.clean_demand.join(per_hour, ["area_code", "ts"], "left")


def price_by_renewables_bins(wh: Warehouse, bins: int = 25) -> DataFrame:
    """Per area, mean price in equal-width bins of solar plus onshore wind."""
    out = stats.binned_means(with_renewables(wh), ["area_code"], "renewables", "price_actual", bins, exact=True)
    return out.withColumnRenamed("mean_load", "mean_price")


# Published forecasts and what they forecast, by columns of the energy export.
PUBLISHED_FORECASTS = {
    "load": ("total_load_forecast", "total_load_actual"),
    "solar": ("forecast_solar_day_ahead", "generation_solar"),
    "wind_onshore": ("forecast_wind_onshore_day_ahead", "generation_wind_onshore"),
    "price": ("price_day_ahead", "price_actual"),
}


def published_forecast_errors(energy: DataFrame) -> DataFrame:
    """Per area, UTC month and measure, the errors of the day-ahead forecasts over
    the hours where forecast and outcome were both delivered."""
    columns = sorted({c for pair in PUBLISHED_FORECASTS.values() for c in pair})
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(f).alias("forecast"), F.col(a).alias("actual")) for m, (f, a) in PUBLISHED_FORECASTS.items()]
    )
    rows = cleaning.parse_energy(energy, columns).select("area_code", month_start("ts").alias("month"), F.inline(pairs))
    error = F.col("forecast") - F.col("actual")
    return (
        rows.where("forecast is not null and actual is not null")
        .groupBy("area_code", "month", "measure")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(error) / F.abs("actual")))).alias("mape_pct"),
        )
    )


def reserve_requirement(energy: DataFrame, cutoff, percent: int = 95) -> DataFrame:
    """Per area and UTC hour of day, the reserve that covers the errors of the published forecasts.

    The error is how much more load solar and onshore wind left over than forecast.  In at least
    ``percent`` of the hours before ``cutoff`` it was at most ``reserve_up``, and its opposite at most
    ``reserve_down``; ``covered_pct`` is the share of later hours in which both would have sufficed.
    Only hours with all six values count; none is filled in.
    """
    load, solar, wind = (PUBLISHED_FORECASTS[m] for m in ("load", "solar", "wind_onshore"))
    rows = cleaning.parse_energy(energy, [*load, *solar, *wind])
    for c in (*load, *solar, *wind):
        rows = rows.where(F.abs(c) < F.lit(float("inf")))
    forecast, actual = (F.col(load[i]) - F.col(solar[i]) - F.col(wind[i]) for i in (0, 1))
    # A group holds one value a day, so its arrays stay small however many areas there are.
    early = F.col("ts") < F.lit(cutoff)
    errors = rows.withColumn("_e", actual - forecast).groupBy("area_code", F.hour("ts").alias("hour")).agg(
        F.sort_array(F.collect_list(F.when(early, F.col("_e")))).alias("_train"), F.collect_list(F.when(~early, F.col("_e"))).alias("_test")
    )
    errors = errors.where(F.size("_train") > 0).withColumns({"n_train": F.size("_train").cast("long"), "n_test": F.size("_test").cast("long")})
    # Whole numbers: the smallest rank with at least the given share of all values up to it.
    rank = F.expr(f"cast((n_train * {int(percent)} + 99) div 100 as int)")
    errors = errors.withColumns(
        {
            "reserve_up": F.greatest(F.lit(0.0), F.element_at("_train", rank)),
            "reserve_down": F.greatest(F.lit(0.0), -F.element_at("_train", -rank)),
        }
    )
    covered = F.size(F.filter("_test", lambda e: (e >= -F.col("reserve_down")) & (e <= F.col("reserve_up"))))
    return errors.select(
        "area_code", "hour", "n_train", "reserve_up", "reserve_down", "n_test", F.try_divide(F.lit(100.0) * covered, F.col("n_test")).alias("covered_pct")
    )


def renewables_price_correlation(wh: Warehouse) -> DataFrame:
    """Per area: Pearson correlation of solar plus onshore wind with the price."""
    p = stats.pearson("renewables", "price_actual")
    return with_renewables(wh).groupBy("area_code").agg(p["n_pairs"].alias("n_pairs"), p["correlation"].alias("correlation"))


def monthly_mix_by_area(wh: Warehouse) -> DataFrame:
    """Per area, UTC month and renewable flag: generation and its share of the
    area-month's total."""
    g = generation_of_demand_hours(wh).join(renewable_flags(wh), "source_name", "inner")
    out = g.groupBy("area_code", month_start("ts").alias("month"), "is_renewable").agg(
        F.sum("generation_mw").alias("total_mwh")
    )
    return stats.share_of_total(out, "total_mwh", ["area_code", "month"])


def store_divergence(wh: Warehouse) -> DataFrame:
    """Where the document store and stored demand disagree, for areas that have
    documents: missing documents or records, loads differing by more than
    0.005, and documents whose timestamp moved away from their id hour."""
    docs = wh.raw.documents.select(
        "area_code",
        instant_with_offset(F.substring_index("_id", "|", -1)).alias("ts"),
        F.col("timestamp").alias("_doc_ts"),
        F.col("demand.total_load_actual").alias("doc_load"),
        F.lit(True).alias("_doc"),
    )
    areas = wh.raw.documents.select("area_code").distinct()
    records = wh.demand.join(areas, "area_code", "left_semi").select(
        "area_code", "ts", F.col(LOAD).alias("stored_load"), F.lit(True).alias("_rec")
    )
    both = docs.join(records, ["area_code", "ts"], "full")
    kinds = F.array(
        F.when(F.col("_rec") & F.col("_doc").isNull(), F.lit("missing_document")),
        F.when(F.col("_doc") & F.col("_rec").isNull(), F.lit("missing_record")),
        F.when(
            F.col("_doc") & F.col("_rec") & (F.col("doc_load").isNull() | (F.abs(F.col("doc_load") - F.col("stored_load")) > 0.005)),
            F.lit("load_differs"),
        ),
        F.when(F.col("_doc") & ~F.col("_doc_ts").eqNullSafe(F.col("ts")), F.lit("timestamp_moved")),
    )
    out = both.select("area_code", "ts", "doc_load", "stored_load", F.explode(F.array_compact(kinds)).alias("kind"))
    return out.select("area_code", "ts", "kind", "doc_load", "stored_load")


def approx_load_percentiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Per area: exact n and approximate median, 90th and 99th percentile load
    with rank error at most n / accuracy, from a mergeable sketch."""
    load = F.col(LOAD)
    q = F.percentile_approx(load, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    out = wh.clean_demand.where(load.isNotNull()).groupBy("area_code").agg(F.count(load).alias("n"), q.alias("_q"))
    return out.select("area_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_city_hour_counts(weather: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trimmed city: exact rows and the approximate number of distinct UTC
    hours reported, from a mergeable HyperLogLog++ sketch."""
    rows = weather.select(strip("city_name").alias("city"), hour_start(to_utc("dt_iso")).alias("hour"))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("hour", rsd).alias("distinct_hours")
    )


def measures_as_float(weather: DataFrame) -> DataFrame:
    """Every DOUBLE column as FLOAT; other columns unchanged, order kept."""
    return weather.select(
        *[
            F.col(f"`{f.name}`").cast("float").alias(f.name) if f.dataType.typeName() == "double" else F.col(f"`{f.name}`")
            for f in weather.schema.fields
        ]
    )


def merit_order_effect(wh: Warehouse) -> DataFrame:
    """Per area, how much the price changes with each MW of solar and onshore wind while the load
    stays the same, and with each MW of load.  Areas without a complete hour have ``n`` 0."""
    fit = stats.two_factor_fit("price_actual", "renewables", LOAD)
    names = {"n": "n", "intercept": "intercept", "effect_a": "renewables_effect", "effect_b": "load_effect", "r2": "r2"}
    found = with_renewables(wh).groupBy("area_code").agg(*[fit[k].alias(name) for k, name in names.items()])
    areas = wh.raw.energy.select("area_code").where("area_code is not null").distinct()
    return areas.join(found, "area_code", "left").na.fill(0, ["n"])


def weather_gap_report(raw_weather: DataFrame, block_hours: int = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Per city, its hours, how many the cleaning fills by interpolation, the longest run of such
    hours, and how many each measure was filled in.

    A missing or implausible value is filled wherever the city has any other value of the measure.
    """
    hours = cleaning.dedupe_weather(raw_weather)
    known = hours.groupBy("city_name").agg(*[(F.count(m) > 0).alias(f"_any_{m}") for m in WEATHER_MEASURES])
    filled = {f"{m}_filled": F.col(m).isNull() & F.col(f"_any_{m}") for m in WEATHER_MEASURES}
    marked = hours.join(broadcast_if_small(known), "city_name").select("city_name", "ts", *[c.alias(n) for n, c in filled.items()])
    some = F.greatest(*[F.col(n) for n in filled])
    marked = marked.withColumn("filled", some)
    counts = marked.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_if("filled").alias("n_filled"), *[F.count_if(n).alias(n) for n in filled]
    )
    runs = longest_run(marked, "filled", ["city_name"], "ts", block_hours)
    return counts.join(runs, "city_name").select("city_name", "n_hours", "n_filled", "longest_run", *filled)
