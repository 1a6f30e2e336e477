"""The relational warehouse and the hourly document store.

Builds, from the cleaned series, the five relational tables (sources, cities,
demand, generation, weather observations), the nested hourly documents and a
quarantine of rows that break a key, not-null or reference rule, and writes
them.  Query jobs use :class:`Warehouse` to get the tables with values exactly
as stored, without re-reading them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import round_half_up, utc_text
from gridcast.operators.series import DEFAULT_BLOCK_HOURS, number_rows
from gridcast.plans import cleaning
from gridcast.plans.inputs import GridTables
from gridcast.session import new_run_dir
from gridcast.sources.joins import broadcast_if_small
from gridcast.sources.tables import ENERGY_MEASURES, WEATHER_ENTRY, write_documents, write_table

# Longest city name the cities table accepts.
CITY_NAME_MAX = 50
SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("is_renewable", T.BooleanType()),
    ]
)
CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("latitude", T.DecimalType(8, 5)),
        T.StructField("longitude", T.DecimalType(8, 5)),
    ]
)
DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in ENERGY_MEASURES],
    ]
)
GENERATION_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("generation_mw", T.DoubleType()),
    ]
)
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("clouds_all", T.DoubleType()),
    ]
)
VIOLATIONS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("item", T.StringType()),
    ]
)

# Decimal places kept when a measure is stored.
STORED_PLACES = {
    "total_load_actual": 2,
    "price_actual": 2,
    "price_day_ahead": 2,
    "generation_mw": 2,
    "temp": 2,
    "pressure": 2,
    "wind_speed": 2,
    "humidity": 1,
    "clouds_all": 1,
}


def build_source_dimension(catalog: DataFrame) -> DataFrame:
    """Sources with ids 1..n in declaration order and the renewable flag
    (a missing flag is false).  Catalog rows without a name are not sources."""
    named = catalog.where(F.col("source_name").isNotNull())
    numbered = number_rows(named, "listed_order", F.floor(F.col("listed_order") / F.lit(4096)), "source_id")
    return numbered.select(
        F.col("source_id").cast("int").alias("source_id"),
        "source_name",
        F.coalesce(F.col("is_renewable"), F.lit(False)).alias("is_renewable"),
    )


def build_city_dimension(sites: DataFrame, validate: bool = True) -> DataFrame:
    """Cities with ids 1..n by ascending site id, coordinates and their area.

    With ``validate``, a name longer than 50 characters, a missing name or a
    repeated name fails the job, as the cities table's constraints would.
    """
    if validate:
        bad = (
            sites.groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(
                F.col("city_name").isNull()
                | (F.col("n") > 1)
                | (F.length("city_name") > F.lit(CITY_NAME_MAX))
            )
            .limit(5)
            .collect()
        )
        if bad:
            raise ValueError(f"city names break the cities table's constraints: {[r['city_name'] for r in bad]}")
    numbered = number_rows(sites, "site_id", F.floor(F.col("site_id") / F.lit(1 << 16)), "city_id")
    return numbered.select(
        F.col("city_id").cast("int").alias("city_id"),
        "city_name",
        "area_code",
        F.col("latitude").cast(T.DecimalType(8, 5)).alias("latitude"),
        F.col("longitude").cast(T.DecimalType(8, 5)).alias("longitude"),
    )


def stored(df: DataFrame, cols) -> DataFrame:
    """Round measures half away from zero to their stored places."""
    return df.withColumns({c: round_half_up(c, STORED_PLACES[c]) for c in cols})


@dataclass
class Warehouse:
    """Cleaned series, dimensions, quarantine rules and stored tables of one load.

    With ``stage=True`` every derived table that several questions share (the
    cleaned series, the dimensions, the regular grid, the feature frame, the
    analysis table) is computed once and written under the shared checkpoint
    folder; later plans read it back instead of re-deriving it from the raw
    exports, and a lost executor does not force recomputation from the raw
    files.
    """

    raw: GridTables
    block_hours: int | None = DEFAULT_BLOCK_HOURS
    stage: bool = False
    _staged: dict = field(default_factory=dict, repr=False)

    def reuse(self, name: str, build, by_time: bool = True) -> DataFrame:
        """The table ``name``, built by ``build()`` once per warehouse.

        Tables made by scanning a larger staged one go without ``by_time``: such a scan
        gives a task as many rows as fit a file split, too many to sort in memory.
        """
        if name not in self._staged:
            df = build()
            if self.stage:
                # Sorted by time, so a range of hours reads only some of the row groups.
                path = new_run_dir(df.sparkSession, f"staged-{name}")
                (df.sortWithinPartitions("ts") if by_time and "ts" in df.columns else df).write.parquet(path)
                df = df.sparkSession.read.schema(df.schema).parquet(path)
            self._staged[name] = df
        return self._staged[name]

    @property
    def clean_demand(self) -> DataFrame:
        return self.reuse("clean_demand", lambda: cleaning.clean_energy_demand(self.raw.energy, self.block_hours))

    @property
    def clean_generation(self) -> DataFrame:
        return self.reuse(
            "clean_generation",
            lambda: cleaning.clean_energy_generation(self.raw.energy, self.raw.catalog, self.block_hours),
            by_time=False,  # it comes so
        )

    @property
    def clean_weather(self) -> DataFrame:
        return self.reuse("clean_weather", lambda: cleaning.clean_weather(self.raw.weather, self.block_hours))

    @property
    def sources(self) -> DataFrame:
        return self.reuse("sources", lambda: build_source_dimension(self.raw.catalog))

    @property
    def cities(self) -> DataFrame:
        return self.reuse("cities", lambda: build_city_dimension(self.raw.sites))

    @cached_property
    def city_areas(self) -> DataFrame:
        """city_name -> area_code for cities that belong to an area."""
        return broadcast_if_small(
            self.raw.sites.where(F.col("area_code").isNotNull()).select("city_name", "area_code")
        )

    @cached_property
    def demand_keys(self) -> DataFrame:
        """(area_code, ts) of demand hours with a load."""
        return self.clean_demand.where(F.col("total_load_actual").isNotNull()).select("area_code", "ts")

    @cached_property
    def weather_checked(self) -> DataFrame:
        """Cleaned weather with its city's id and area and the first broken rule."""
        cities = broadcast_if_small(self.cities.select("city_name", "city_id", F.col("area_code").alias("_area")))
        w = self.clean_weather.join(cities, "city_name", "left")
        hours = self.demand_keys.select(F.col("area_code").alias("_area"), "ts", F.lit(True).alias("_has_demand"))
        w = w.join(hours, ["_area", "ts"], "left")
        rule = (
            F.when(F.col("city_id").isNull(), F.lit("unknown_city"))
            .when(F.col("_area").isNull(), F.lit("no_area"))
            .when(F.col("_has_demand").isNull(), F.lit("no_demand_hour"))
        )
        return w.withColumn("rule", rule).withColumnRenamed("_area", "area_code").drop("_has_demand")

    @cached_property
    def violations(self) -> DataFrame:
        """Every cleaned demand or weather row that breaks a rule, one row per rule."""
        demand = self.clean_demand.where(F.col("total_load_actual").isNull()).select(
            F.lit("demand").alias("table_name"),
            F.lit("load_null").alias("rule"),
            "area_code",
            "ts",
            F.lit(None).cast("string").alias("item"),
        )
        weather = self.weather_checked.where(F.col("rule").isNotNull()).select(
            F.lit("weather").alias("table_name"),
            "rule",
            "area_code",
            "ts",
            F.col("city_name").alias("item"),
        )
        return demand.unionByName(weather)

    @cached_property
    def generation_checked(self) -> DataFrame:
        hours = self.demand_keys.withColumn("_has_demand", F.lit(True))
        g = self.clean_generation.join(hours, ["area_code", "ts"], "left")
        return g.withColumn("rule", F.when(F.col("_has_demand").isNull(), F.lit("no_demand_hour"))).drop("_has_demand")

    @cached_property
    def quarantine(self) -> DataFrame:
        """Violations plus generation rows dropped because their hour has no demand."""
        gen = self.generation_checked.where(F.col("rule").isNotNull()).select(
            F.lit("generation").alias("table_name"), "rule", "area_code", "ts", F.col("source_name").alias("item")
        )
        return self.violations.unionByName(gen)

    @cached_property
    def demand(self) -> DataFrame:
        """Stored demand: cleaned rows with a load, rounded to 2 places."""
        d = self.clean_demand.where(F.col("total_load_actual").isNotNull())
        return stored(d, ENERGY_MEASURES).select(*DEMAND_SCHEMA.fieldNames())

    @property
    def generation(self) -> DataFrame:
        """Stored generation of demand hours, with the source id."""

        def build():
            g = self.generation_checked.where(F.col("rule").isNull())
            g = g.join(broadcast_if_small(self.sources.select("source_name", "source_id")), "source_name", "inner")
            return stored(g, ["generation_mw"]).select(*GENERATION_SCHEMA.fieldNames())

        return self.reuse("generation", build, by_time=False)

    @property
    def weather_observations(self) -> DataFrame:
        """Stored weather of cities with an area and a demand hour, with the city id."""

        def build():
            w = self.weather_checked.where(F.col("rule").isNull())
            return stored(w, cleaning.WEATHER_MEASURES).select(*WEATHER_SCHEMA.fieldNames())

        return self.reuse("weather_observations", build, by_time=False)

    @cached_property
    def documents(self) -> DataFrame:
        return nest_hourly_documents(self.clean_demand, self.clean_generation, self.clean_weather, self.raw.sites)


def nest_hourly_documents(
    clean_demand: DataFrame, clean_generation: DataFrame, clean_weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """One document per demand hour with a load.

    ``_id`` is ``area_code|yyyy-MM-ddTHH:mm:ssZ``; ``demand`` holds the three
    demand values; ``generation`` maps every source to its value (nulls kept);
    ``weather`` lists the area's cities at that hour ordered by city name, and
    is empty when there are none.  Values are not rounded.
    """
    demand = clean_demand.where(F.col("total_load_actual").isNotNull())
    gen = clean_generation.groupBy("area_code", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("source_name", "generation_mw"))).alias("generation")
    )
    areas = broadcast_if_small(sites.where(F.col("area_code").isNotNull()).select("city_name", "area_code"))
    entry = F.struct(
        F.col("city_name").alias("city"), *[F.col(c) for c in WEATHER_ENTRY.fieldNames()[1:]]
    )
    weather = (
        clean_weather.join(areas, "city_name", "inner")
        .groupBy("area_code", "ts")
        .agg(F.sort_array(F.collect_list(entry)).alias("weather"))
    )
    docs = demand.join(gen, ["area_code", "ts"], "left").join(weather, ["area_code", "ts"], "left")
    empty = F.array().cast(T.ArrayType(WEATHER_ENTRY))
    return docs.select(
        F.concat(F.col("area_code"), F.lit("|"), utc_text("ts")).alias("_id"),
        "area_code",
        F.col("ts").alias("timestamp"),
        F.struct(*[F.col(m) for m in ENERGY_MEASURES]).alias("demand"),
        "generation",
        F.coalesce(F.col("weather"), empty).alias("weather"),
    )


WAREHOUSE_TABLES = (
    "sources",
    "cities",
    "demand",
    "generation",
    "weather_observations",
    "documents",
    "quarantine",
)


def load_warehouse(raw: GridTables, root: str, block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Build and write every table of the warehouse under ``root`` and report
    row counts, one row per table.

    Each output is replaced whole, so rerunning after a stop rewrites all of
    them.  Fact tables are partitioned by UTC month and sorted by area and time
    within files, so range scans prune partitions and row groups.  The cleaned
    series are written once to a staging folder and read back, so the
    documents, facts and quarantine reuse them instead of cleaning again.
    """
    spark = raw.spark
    root = root.rstrip("/")
    wh = Warehouse(raw, block_hours)

    stage = f"{root}/_staging"
    write_table(wh.clean_demand, f"{stage}/clean_demand")
    write_table(wh.clean_generation, f"{stage}/clean_generation")
    write_table(wh.clean_weather, f"{stage}/clean_weather")
    staged = Warehouse(raw, block_hours)
    for name in ("clean_demand", "clean_generation", "clean_weather"):
        staged._staged[name] = spark.read.parquet(f"{stage}/{name}")

    month = F.date_format("ts", "yyyy-MM")
    write_table(staged.sources, f"{root}/sources", SOURCES_SCHEMA)
    write_table(staged.cities, f"{root}/cities", CITIES_SCHEMA)
    write_table(staged.demand.withColumn("month", month), f"{root}/demand", None, ["month"], ["area_code", "ts"])
    write_table(
        staged.generation.withColumn("month", month), f"{root}/generation", None, ["month"], ["area_code", "ts"]
    )
    write_table(
        staged.weather_observations.withColumn("month", month),
        f"{root}/weather_observations",
        None,
        ["month"],
        ["city_id", "ts"],
    )
    write_documents(staged.documents, f"{root}/documents")
    write_table(staged.quarantine, f"{root}/quarantine")

    counts = [(name, spark.read.parquet(f"{root}/{name}").count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
