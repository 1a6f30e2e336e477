"""Apply a log of record changes to a keyed table as set-based Spark jobs.

Requests are applied one at a time in log order, each seeing the effect of
earlier ones, but no request is replayed in a loop:

* Whether a key exists before a request only depends on the last valid create
  or delete before it (a create leaves the key present, a delete absent).  That
  is a "last known value before" per key, computed with the blocked carry of
  :mod:`gridcast.operators.series`, so a key with a huge number of requests is
  still spread over many tasks.
* Statuses follow from that flag: a create on a present key is a conflict, an
  update, patch or delete on an absent key is not found.
* The final row of a key takes, per field, the value of the last successful
  write to it (a create writes every field), which is an aggregation that
  combines map-side.

:func:`version_history` lists every state that a record had on the way.

The result is a new table; the input is never modified.  The ordered
requests are checkpointed once to the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.series import DEFAULT_BLOCK_HOURS, neighbours, with_position

# Statuses reported per request.
OK, CONFLICT, NOT_FOUND, INVALID = "ok", "conflict", "not_found", "invalid"

ORDER = ("received_at", "change_id")


@dataclass
class Applied:
    """The outcome of a batch of requests."""

    statuses: DataFrame
    table: DataFrame
    removed_keys: DataFrame
    events: DataFrame


def apply_changes(
    table: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> Applied:
    """Apply ``requests`` to ``table`` in ``(received_at, change_id)`` order.

    ``table`` holds ``keys`` and ``fields``, one row per key.  ``requests``
    holds ``keys``, ``change_id``, ``received_at``, ``action`` (create, update,
    patch or delete), ``valid`` and, per field ``f``, ``set_f`` (whether the
    request supplies it) and ``f`` (the supplied value; explicit nulls are
    values).  A create supplies every field.

    Returns the status per request, the new table and the keys that lost their
    row at least once (for cascading deletes to child tables).  ``events`` are
    the requests with their ``status``.
    """
    keys, fields = list(keys), list(fields)
    present = table.select(*keys).withColumn("_init", F.lit(True))
    ev = requests.join(present, keys, "left").withColumn("_init", F.coalesce(F.col("_init"), F.lit(False)))
    setter = F.when(F.col("valid") & (F.col("action") == "create"), F.lit(True)).when(
        F.col("valid") & (F.col("action") == "delete"), F.lit(False)
    )
    ev = ev.withColumn("_setter", setter)
    ev = neighbours(ev, ["_setter"], keys, "received_at", None, block_hours, ORDER, ("prev",), strict=True)
    exists = F.coalesce(F.col("_prev__setter")["v"], F.col("_init"))
    action = F.col("action")
    status = (
        F.when(~F.col("valid"), F.lit(INVALID))
        .when(action == "create", F.when(exists, F.lit(CONFLICT)).otherwise(F.lit(OK)))
        .otherwise(F.when(exists, F.lit(OK)).otherwise(F.lit(NOT_FOUND)))
    )
    # Statuses and final rows both read the ordered requests: checkpoint them
    # once so neither recomputes the windows, and a lost executor recomputes
    # nothing upstream.
    ev = ev.withColumn("status", status).checkpoint()
    statuses = ev.select("change_id", "status")

    ok = F.col("status") == OK
    order = F.struct(*[F.col(o) for o in ORDER])
    writes = []
    for f in fields:
        wrote = ok & ((action == "create") | (action.isin("update", "patch") & F.col(f"set_{f}")))
        writes.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(wrote, order)).alias(f"_w_{f}"))
    final = ev.groupBy(*keys).agg(
        F.max_by(F.col("_setter"), F.when(F.col("_setter").isNotNull(), order)).alias("_last_setter"),
        F.bool_or("_init").alias("_init"),
        F.bool_or(ok & (action == "delete")).alias("_removed"),
        *writes,
    )
    final_exists = F.coalesce(F.col("_last_setter"), F.col("_init"))
    old = table.select(*keys, *[F.col(f).alias(f"_old_{f}") for f in fields], F.lit(True).alias("_had"))
    merged = old.join(final, keys, "full")
    keep = F.when(F.col("_init").isNull(), F.col("_had")).otherwise(final_exists)
    values = [
        F.when(F.col(f"_w_{f}").isNotNull(), F.col(f"_w_{f}")["v"]).otherwise(F.col(f"_old_{f}")).alias(f)
        for f in fields
    ]
    new_table = merged.where(keep).select(*keys, *values)
    removed = final.where(F.col("_removed")).select(*keys)
    return Applied(statuses, new_table, removed, ev)


def version_history(
    table: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Every version that a record of ``table`` had while ``events`` of
    :func:`apply_changes` were applied to it.

    Returns ``keys``, ``version`` (from 1, going on after a delete), the
    ``change_id`` and time (``valid_from``) of the request that opened it, both
    null for rows stored at the start, the time of the one that ended it
    (``valid_to``, null while it stands) and its ``fields``.  Requests that failed
    or changed no value leave no trace.  Only records with requests are ordered.
    """
    keys, fields = list(keys), list(fields)
    done = events.where(F.col("status") == OK)
    touched = done.select(*keys).distinct()
    first = {o: F.lit(None).cast(events.schema[o].dataType) for o in ORDER}
    sets = {f"set_{f}": F.lit(True) for f in fields}
    start = table.join(touched, keys, "left_semi").withColumns({**first, **sets, "action": F.lit("create")})
    ev = start.unionByName(done.select(*start.columns))

    create, delete = F.col("action") == "create", F.col("action") == "delete"
    wrote = {f"_w_{f}": F.when(create | (~delete & F.col(f"set_{f}")), F.struct(F.col(f).alias("v"))) for f in fields}
    ev = neighbours(ev.withColumns(wrote), list(wrote), keys, "received_at", None, block_hours, ORDER, ("prev",), strict=True)
    before = {f: F.col(f"_prev__w_{f}")["v"]["v"] for f in fields}
    after = {f: F.when(F.col(f"_w_{f}").isNotNull(), F.col(f"_w_{f}")["v"]).otherwise(before[f]) for f in fields}
    changed = F.lit(False)
    for f in fields:
        changed = changed | ~after[f].eqNullSafe(before[f])
    turns = ev.select(*keys, *ORDER, (create | (~delete & changed)).alias("_opens"), delete.alias("_ends"), *[after[f].alias(f) for f in fields])
    turns = turns.where("_opens or _ends").withColumn("_at", F.col("received_at")).checkpoint()
    turns = neighbours(turns, ["_at"], keys, "received_at", None, block_hours, ORDER, ("next",), strict=True)
    versions = with_position(turns.where("_opens"), keys, "received_at", block_hours, "_n", list(ORDER))

    def shown(rows: DataFrame, version: Column, **times: Column) -> DataFrame:
        return rows.select(*keys, version.cast("long").alias("version"), *[c.alias(n) for n, c in times.items()], *fields)

    untouched = table.join(touched, keys, "left_anti").withColumns(first)
    began = {"change_id": F.col("change_id"), "valid_from": F.col("received_at")}
    return shown(versions, F.col("_n") + 1, **began, valid_to=F.col("_next__at")["v"]).union(shown(untouched, F.lit(1), **began, valid_to=F.col("received_at")))


def valid_number(v: Column, path: str) -> Column:
    """True when the JSON value at ``path`` is a number or null (or absent)."""
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return t.isNull() | (t == "VOID") | t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")


def json_object(body: Column) -> Column:
    """The body parsed as JSON when it is an object, else null."""
    v = F.try_parse_json(body)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def has_key(v: Column, name: str) -> Column:
    """True when the JSON object holds ``name``, even with a null value."""
    return F.coalesce(F.variant_get(v, f"$.{name}", "variant").isNotNull(), F.lit(False))
