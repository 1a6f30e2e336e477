"""Record-change requests against the relational demand table and the
document store: payload validation, statuses and the changed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import instant_with_offset, round_half_up, to_utc, utc_text
from gridcast.operators.changes import Applied, apply_changes, has_key, json_object, valid_number
from gridcast.sources.tables import DEMAND_STRUCT, DOCUMENT_SCHEMA, ENERGY_MEASURES, WEATHER_ENTRY

WRITE_ACTIONS = ("create", "update", "patch")
DOCUMENT_FIELDS = ("timestamp", "demand", "generation", "weather")


def distinct_requests(changes: DataFrame, store: str) -> DataFrame:
    """Requests of one store, once per change id (a request logged twice is
    identical in every column)."""
    return changes.where(F.col("store") == store).dropDuplicates(["change_id"])


def _number(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "double")


def typed_relational_requests(changes: DataFrame) -> DataFrame:
    """Type every relational request body.

    ``ts`` is the body's ``timestamp`` (or ``ts``) for a create and the record
    id otherwise, read as an instant with offset.  ``set_fields`` lists the
    demand measures the body holds, explicit nulls included.  ``reject_reason``
    is the first of malformed, bad_time, bad_type, missing_load and null_load
    that applies, or null.
    """
    req = distinct_requests(changes, "relational")
    v = json_object(F.col("body"))
    is_write = F.col("action").isin(*WRITE_ACTIONS)
    body_time = F.coalesce(
        F.try_variant_get(v, "$.timestamp", "string"), F.try_variant_get(v, "$.ts", "string")
    )
    ts = F.when(F.col("action") == "create", instant_with_offset(body_time)).otherwise(
        instant_with_offset("record_id")
    )
    present = {m: has_key(v, m) for m in ENERGY_MEASURES}
    set_fields = F.filter(
        F.array(*[F.when(present[m], F.lit(m)) for m in ENERGY_MEASURES]), lambda x: x.isNotNull()
    )
    bad_type = F.lit(False)
    for m in ENERGY_MEASURES:
        bad_type = bad_type | (present[m] & ~valid_number(v, f"$.{m}"))
    load = _number(v, "total_load_actual")
    reason = (
        F.when(is_write & v.isNull(), F.lit("malformed"))
        .when(is_write & F.col("ts").isNull(), F.lit("bad_time"))
        .when(is_write & bad_type, F.lit("bad_type"))
        .when((F.col("action") == "create") & load.isNull(), F.lit("missing_load"))
        .when(F.col("action").isin("update", "patch") & present["total_load_actual"] & load.isNull(), F.lit("null_load"))
    )
    typed = req.withColumn("_v", v).withColumn("ts", F.when(is_write | (F.col("action") == "delete"), ts))
    typed = typed.select(
        "change_id",
        "received_at",
        "action",
        "area_code",
        "ts",
        *[_number(F.col("_v"), m).alias(m) for m in ENERGY_MEASURES],
        F.when(F.col("_v").isNotNull(), set_fields).otherwise(F.array().cast("array<string>")).alias("set_fields"),
        F.when(is_write, reason.cast("string")).alias("reject_reason"),
        *[F.coalesce(present[m], F.lit(False)).alias(f"set_{m}") for m in ENERGY_MEASURES],
    )
    return typed


def validate_change_payloads(changes: DataFrame) -> DataFrame:
    """Typed relational create, update and patch requests with reject reasons."""
    typed = typed_relational_requests(changes).where(F.col("action").isin(*WRITE_ACTIONS))
    return typed.select(
        "change_id",
        "action",
        "area_code",
        "ts",
        *ENERGY_MEASURES,
        "set_fields",
        "reject_reason",
    )


def apply_relational_changes(stored_demand: DataFrame, changes: DataFrame, block_hours=None) -> Applied:
    """Apply relational requests to stored demand; values set by requests are
    rounded half away from zero to 2 places like stored values."""
    typed = typed_relational_requests(changes)
    # A delete is never rejected: an id that does not parse names no row, so it is not found.
    valid = F.when(F.col("action") == "delete", F.lit(True)).otherwise(F.col("reject_reason").isNull())
    requests = typed.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumns(
        {m: round_half_up(m, 2) for m in ENERGY_MEASURES}
    )
    table = stored_demand.select("area_code", "ts", *ENERGY_MEASURES)
    kwargs = {} if block_hours is None else {"block_hours": block_hours}
    return apply_changes(table, requests, ["area_code", "ts"], ENERGY_MEASURES, **kwargs)


def cascade(children: DataFrame, removed_keys: DataFrame, on=("area_code", "ts")) -> DataFrame:
    """Child rows whose parent key was never removed."""
    return children.join(removed_keys, list(on), "left_anti")


def typed_document_requests(changes: DataFrame) -> DataFrame:
    """Type every document request: the key ``_id``, validity and the four
    replaceable fields with a flag saying whether the body supplies each."""
    req = distinct_requests(changes, "document")
    v = json_object(F.col("body"))
    create = F.col("action") == "create"
    body_ts = to_utc(F.try_variant_get(v, "$.timestamp", "string"))
    demand_obj = F.schema_of_variant(F.variant_get(v, "$.demand", "variant")).startswith("OBJECT")
    created_id = F.concat(F.col("area_code"), F.lit("|"), utc_text(body_ts))
    key = F.when(create, created_id).otherwise(F.col("record_id"))
    valid = (
        F.when(F.col("action") == "delete", F.lit(True))
        .when(v.isNull(), F.lit(False))
        .when(create, body_ts.isNotNull() & F.coalesce(demand_obj, F.lit(False)))
        .otherwise(F.lit(True))
    )
    values = {
        "timestamp": body_ts,
        "demand": F.try_variant_get(v, "$.demand", DEMAND_STRUCT.simpleString()),
        "generation": F.try_variant_get(v, "$.generation", "map<string,double>"),
        "weather": F.try_variant_get(v, "$.weather", T.ArrayType(WEATHER_ENTRY).simpleString()),
    }
    empty = F.array().cast(T.ArrayType(WEATHER_ENTRY))
    creates = {"weather": F.coalesce(values["weather"], empty)}
    out = req.select(
        "change_id",
        "received_at",
        "action",
        "area_code",
        key.alias("_id"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *[F.when(create, creates.get(f, values[f])).otherwise(values[f]).alias(f) for f in DOCUMENT_FIELDS],
        *[F.coalesce(has_key(v, f), F.lit(False)).alias(f"set_{f}") for f in DOCUMENT_FIELDS],
    )
    return out


def apply_document_changes(docs: DataFrame, changes: DataFrame, block_hours=None) -> Applied:
    """Apply document requests: supplied top-level fields replace the stored
    ones whole; ``_id`` and ``area_code`` never change."""
    requests = typed_document_requests(changes)
    table = docs.select("_id", "area_code", *DOCUMENT_FIELDS)
    kwargs = {} if block_hours is None else {"block_hours": block_hours}
    fields = ["area_code", *DOCUMENT_FIELDS]
    requests = requests.withColumn("set_area_code", F.lit(False))
    applied = apply_changes(table, requests, ["_id"], fields, **kwargs)
    applied.table = applied.table.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA.fields]
    )
    return applied
