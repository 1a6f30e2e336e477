"""Energy exports that arrive as CSV files, one whole file a row.

Every file names its own columns, in any order, with or without quotes and with either line end.
Lines that don't fit their header go to quarantine with their delivery; of several deliveries of an
hour the latest counts, whole.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import round_half_up, to_utc
from gridcast.operators.series import DEFAULT_BLOCK_HOURS, interpolate, latest_per_key
from gridcast.sources.tables import ENERGY_MEASURES

FIELD_COUNT, BAD_TIME, NO_HEADER = "field_count", "bad_time", "no_header"


def column_name(header: str) -> str:
    """The column that a CSV header names: lower case, other runs than letters and digits as one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower())


def file_lines(content: str) -> Iterator[tuple[int, str, list[str]]]:
    """``(number, text, fields)`` of every line of a CSV file that isn't empty, the header being line 1."""
    lines = content.replace("\r\n", "\n").split("\n")
    reader, before = csv.reader(line + "\n" for line in lines), 0
    for fields in reader:
        if fields:
            yield before + 1, "\n".join(lines[before : reader.line_num]), fields
        before = reader.line_num


def delivered_lines(deliveries: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Every line of the delivered files: its delivery, number, time (``ts``) and ``measures``.

    A measure that the file lacks, an empty field and anything but a finite number are null.  Lines
    with another number of fields than their header or without a time have a ``reason`` and their
    text; so has a file without a header.
    """
    measures = list(measures)
    about = ["delivery_id", "area_code", "file_name", "delivered_at"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)  # an open quote runs on to the end of its file
        for batch in batches:
            for row, content in enumerate(batch["content"].to_pylist()):
                found = file_lines(content or "")
                _, _, header = next(found, (0, "", []))
                names = [column_name(h) for h in header]
                place = [names.index(m) if m in names else None for m in ("time", *measures)]
                rows = []
                for number, text, fields in found:
                    fits = len(fields) == len(names)
                    rows.append((number, None if fits else FIELD_COUNT, text, *(fields[p] if fits and p is not None else None for p in place)))
                if not header:
                    rows.append((1, NO_HEADER, content, *(None for _ in place)))
                if rows:
                    lines = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                    delivery = pa.Table.from_batches([batch]).select(about).take([row] * len(rows)).combine_chunks().to_batches()[0]
                    yield pa.RecordBatch.from_arrays([*delivery.columns, *lines], [*about, "line", "reason", "text", "time", *measures])

    kinds = [pa.int32(), *[pa.string()] * (len(measures) + 3)]
    columns = ", ".join(["line int", "reason string", "text string", "time string", *(f"{m} string" for m in measures)])
    schema = ", ".join(f"{c} {deliveries.schema[c].dataType.simpleString()}" for c in about)
    lines = deliveries.select(*about, "content").mapInArrow(parse, f"{schema}, {columns}")

    def number(m: str) -> F.Column:
        value = F.col(m).try_cast("double")
        return F.when(F.abs(value) < F.lit(float("inf")), value).alias(m)

    ts = to_utc("time")
    reason = F.coalesce("reason", F.when(ts.isNull(), F.lit(BAD_TIME)))
    return lines.select(*about, "line", ts.alias("ts"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("text")).alias("text"), *[number(m) for m in measures])


def quarantined(lines: DataFrame) -> DataFrame:
    """The broken lines with their delivery."""
    return lines.where("reason is not null").select("delivery_id", "area_code", "file_name", "line", "reason", "text")


def counting_lines(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One line per area and hour: that of the latest delivery, the last one in its file."""
    latest = [F.desc("delivered_at"), F.desc("delivery_id"), F.desc("line")]
    return latest_per_key(lines.where("reason is null and area_code is not null"), ["area_code", "ts"], latest).select("area_code", "ts", *measures)


def source_columns(catalog: DataFrame) -> dict[str, str]:
    """The generation column of every catalogued source; the catalog is a short fixed list."""
    named = catalog.where("source_name is not null").select("source_name", "csv_header").orderBy("listed_order", "csv_header")
    return {r["source_name"]: r["csv_header"] for r in named.collect()}


def hourly_records(lines: DataFrame, sources: dict[str, str], block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """One record per area and delivered hour, gaps filled by time interpolation within each area."""
    measures = [*ENERGY_MEASURES, *sources.values()]
    filled = interpolate(counting_lines(lines, measures), measures, ["area_code"], "ts", "time", block_hours)
    entries = [part for name, column in sources.items() for part in (F.lit(name), F.col(column))]
    return filled.select("area_code", "ts", *ENERGY_MEASURES, F.create_map(*entries).cast("map<string,double>").alias("generation"))


def corrections(lines: DataFrame, sources: dict[str, str], demand: DataFrame, generation: DataFrame) -> DataFrame:
    """``area_code, ts, measure, old_value, new_value`` for every stored value that the deliveries add or change.

    A delivered value replaces the stored one, a missing one leaves it.  An hour that isn't stored
    yet is added if its load was delivered.  Values are rounded as stored ones are.
    """
    measures = [*ENERGY_MEASURES, *sources.values()]
    names = {**{m: m for m in ENERGY_MEASURES}, **{column: name for name, column in sources.items()}}
    given = counting_lines(lines, measures)
    hours = demand.select("area_code", "ts", F.lit(True).alias("_stored"))
    given = given.join(hours, ["area_code", "ts"], "left").where(F.col("_stored").isNotNull() | F.col(ENERGY_MEASURES[0]).isNotNull())
    new = given.select("area_code", "ts", *[round_half_up(m, 2).alias(names[m]) for m in measures])
    new = new.unpivot(["area_code", "ts"], list(names.values()), "measure", "new_value").where("new_value is not null")
    old = demand.select("area_code", "ts", *ENERGY_MEASURES).unpivot(["area_code", "ts"], list(ENERGY_MEASURES), "measure", "old_value")
    old = old.union(generation.select("area_code", "ts", "source_name", "generation_mw"))
    changed = new.join(old, ["area_code", "ts", "measure"], "left").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select("area_code", "ts", "measure", "old_value", "new_value")


def refreshed(changes: DataFrame, demand: DataFrame, generation: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored demand and generation with the :func:`corrections` in place.  ``generation`` keeps its columns;
    a source that an added hour lacks has no row."""
    wide = changes.where(F.col("measure").isin(*ENERGY_MEASURES)).groupBy("area_code", "ts").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("new_value"))).alias(f"_{m}") for m in ENERGY_MEASURES]
    )
    new_demand = demand.join(wide, ["area_code", "ts"], "full").select(
        "area_code", "ts", *[F.coalesce(f"_{m}", m).alias(m) for m in ENERGY_MEASURES]
    )
    ids = generation.select("source_name", "source_id").distinct()
    news = changes.where(~F.col("measure").isin(*ENERGY_MEASURES)).select("area_code", "ts", F.col("measure").alias("source_name"), "new_value")
    merged = generation.drop("source_id").join(news, ["area_code", "ts", "source_name"], "full")
    merged = merged.withColumn("generation_mw", F.coalesce("new_value", "generation_mw")).join(ids, "source_name", "left")
    return new_demand, merged.select(*generation.columns)
