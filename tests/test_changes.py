"""The set-based change engine against a one-request-at-a-time replay."""

import json
from datetime import datetime, timedelta

import pytest

from gridcast.operators.changes import apply_changes, version_history
from gridcast.plans import changes as plans
from gridcast.plans.jobs import warehouse

T0 = datetime(2022, 1, 1)
MEASURES = ["total_load_actual", "price_actual", "price_day_ahead"]


def replay(table, requests):
    """Apply typed requests sequentially: the definition the engine must meet."""
    state = {(r["area_code"], r["ts"]): {m: r[m] for m in MEASURES} for r in table}
    statuses = {}
    for r in sorted(requests, key=lambda r: (r["received_at"], r["change_id"])):
        key = (r["area_code"], r["ts"])
        if not r["valid"]:
            statuses[r["change_id"]] = "invalid"
        elif r["action"] == "create":
            if key in state and key[1] is not None:
                statuses[r["change_id"]] = "conflict"
            else:
                state[key] = {m: r[m] for m in MEASURES}
                statuses[r["change_id"]] = "ok"
        elif key not in state or key[1] is None:
            statuses[r["change_id"]] = "not_found"
        elif r["action"] == "delete":
            del state[key]
            statuses[r["change_id"]] = "ok"
        else:
            for m in MEASURES:
                if r[f"set_{m}"]:
                    state[key][m] = r[m]
            statuses[r["change_id"]] = "ok"
    return state, statuses


def request(cid, action, hour, minute, valid=True, **values):
    row = {
        "change_id": cid,
        "received_at": T0 + timedelta(days=1, minutes=minute),
        "action": action,
        "area_code": "A",
        "ts": None if hour is None else T0 + timedelta(hours=hour),
        "valid": valid,
    }
    for m in MEASURES:
        row[m] = values.get(m)
        row[f"set_{m}"] = m in values or action == "create"
    return row


SCHEMA = (
    "change_id long, received_at timestamp, action string, area_code string, ts timestamp, valid boolean, "
    "total_load_actual double, set_total_load_actual boolean, price_actual double, set_price_actual boolean, "
    "price_day_ahead double, set_price_day_ahead boolean"
)


@pytest.mark.parametrize("block", [None, 1])
def test_engine_matches_sequential_replay(spark, block):
    table = [{"area_code": "A", "ts": T0 + timedelta(hours=h), "total_load_actual": 100.0 + h, "price_actual": 5.0, "price_day_ahead": 6.0} for h in range(4)]
    reqs = [
        request(1, "create", 0, 1, total_load_actual=1.0),  # conflict: exists
        request(2, "patch", 1, 2, price_actual=None),  # explicit null clears the price
        request(3, "delete", 2, 3),
        request(4, "patch", 2, 4, price_actual=9.0),  # not found after the delete
        request(5, "create", 2, 5, total_load_actual=7.0, price_actual=8.0),  # re-created, omitted price null
        request(6, "update", 9, 6, total_load_actual=3.0),  # unknown key
        request(7, "patch", 3, 7, valid=False, total_load_actual=None),  # rejected payload
        request(8, "patch", 3, 8),  # empty patch changes nothing
        request(9, "delete", None, 9),  # an id that does not parse
        request(10, "create", 9, 90, total_load_actual=1.0),  # arrives late but is ordered by received_at
        request(11, "patch", 9, 60, total_load_actual=2.0),  # before the create: not found
    ]
    # received late in the log: ordering is by received_at, not by arrival
    reqs[9]["received_at"] = T0 + timedelta(days=1, minutes=90)
    t = spark.createDataFrame([(r["area_code"], r["ts"], r["total_load_actual"], r["price_actual"], r["price_day_ahead"]) for r in table], "area_code string, ts timestamp, total_load_actual double, price_actual double, price_day_ahead double")
    rq = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in reqs], SCHEMA)
    kwargs = {"block_hours": block}
    applied = apply_changes(t, rq, ["area_code", "ts"], MEASURES, **kwargs)
    state, statuses = replay(table, reqs)
    got_status = {r["change_id"]: r["status"] for r in applied.statuses.collect()}
    assert got_status == statuses
    got = {(r["area_code"], r["ts"]): {m: r[m] for m in MEASURES} for r in applied.table.collect()}
    assert got == state
    removed = {(r["area_code"], r["ts"]) for r in applied.removed_keys.collect()}
    assert removed == {("A", T0 + timedelta(hours=2))}


def history(table, requests, statuses):
    """Versions from applying the successful requests one at a time."""
    versions = {(r["area_code"], r["ts"]): [[None, None, None, [r[m] for m in MEASURES]]] for r in table}
    for r in sorted(requests, key=lambda r: (r["received_at"], r["change_id"])):
        if statuses[r["change_id"]] != "ok":
            continue
        own = versions.setdefault((r["area_code"], r["ts"]), [])
        if r["action"] == "delete":
            own[-1][2] = r["received_at"]
            continue
        values = [r[m] if r["action"] == "create" or r[f"set_{m}"] else own[-1][3][i] for i, m in enumerate(MEASURES)]
        if r["action"] == "create" or values != own[-1][3]:
            if r["action"] != "create":
                own[-1][2] = r["received_at"]
            own.append([r["change_id"], r["received_at"], None, values])
    return sorted((*key, n + 1, *map(str, v[:3]), *map(str, v[3])) for key, own in versions.items() for n, v in enumerate(own))


@pytest.mark.parametrize("block", [None, 1])
def test_version_history_matches_replay(spark, rng, block):
    table = [{"area_code": "A", "ts": T0 + timedelta(hours=h), "total_load_actual": 1.0, "price_actual": None, "price_day_ahead": 2.0} for h in range(5)]
    reqs = []
    for cid in range(150):
        action = str(rng.choice(["create", "update", "patch", "delete"], p=[0.3, 0.2, 0.3, 0.2]))
        values = {m: None if m != MEASURES[0] and rng.random() < 0.3 else float(rng.integers(3)) for m in MEASURES if action == "create" or rng.random() < 0.5}
        # Several requests arrive in the same minute: their ids decide.
        reqs.append(request(cid, action, int(rng.integers(8)), int(rng.integers(60)) * 7, valid=bool(rng.random() < 0.9), **values))
    t = spark.createDataFrame([tuple(r.values()) for r in table], "area_code string, ts timestamp, total_load_actual double, price_actual double, price_day_ahead double")
    rq = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in reqs], SCHEMA)
    applied = apply_changes(t, rq, ["area_code", "ts"], MEASURES, block_hours=block)
    state, statuses = replay(table, reqs)
    assert {r["change_id"]: r["status"] for r in applied.statuses.collect()} == statuses
    rows = version_history(t, applied.events, ["area_code", "ts"], MEASURES, block_hours=block).collect()
    assert sorted((r["area_code"], r["ts"], r["version"], str(r["change_id"]), str(r["valid_from"]), str(r["valid_to"]), *(str(r[m]) for m in MEASURES)) for r in rows) == history(table, reqs, statuses)
    assert {(r["area_code"], r["ts"]): {m: r[m] for m in MEASURES} for r in rows if r["valid_to"] is None} == state


def test_payload_validation_reasons(spark):
    # Request bodies below are made up for the test, including the truncated one.
    rows = [
        (1, "create", None, json.dumps({"ts": "2022-01-01T00:00:00Z", "total_load_actual": 5})),
        (2, "create", None, json.dumps({"timestamp": "2022-01-01T00:00:00+01:00", "price_actual": 5})),
        (3, "patch", "2022-01-01T00:00:00Z", json.dumps({"total_load_actual": None})),
        (4, "patch", "2022-01-01T00:00:00Z", '{"total_load_actual": 5'),
        (5, "update", "not a time", json.dumps({"price_actual": 1})),
        (6, "patch", "2022-01-01T00:00:00Z", json.dumps({"price_actual": "high"})),
        (7, "patch", "2022-01-01T00:00:00Z", json.dumps({})),
        (8, "create", None, json.dumps({"total_load_actual": 5})),
        (9, "patch", "2022-01-01T00:00:00Z", json.dumps({"price_day_ahead": None, "other": 1})),
    ]
    df = spark.createDataFrame(
        [(cid, T0, "relational", action, "A", rid, body) for cid, action, rid, body in rows],
        "change_id long, received_at timestamp, store string, action string, area_code string, record_id string, body string",
    )
    out = {r["change_id"]: r for r in plans.validate_change_payloads(df).collect()}
    assert [out[i]["reject_reason"] for i in range(1, 10)] == [
        None, "missing_load", "null_load", "malformed", "bad_time", "bad_type", None, "bad_time", None,
    ]
    assert out[2]["ts"] == datetime(2021, 12, 31, 23)
    assert out[9]["set_fields"] == ["price_day_ahead"]
    assert out[7]["set_fields"] == []


def test_relational_log_on_odd_tables_matches_replay(spark, odd_root):
    wh = warehouse(spark, odd_root)
    typed = plans.typed_relational_requests(wh.raw.changes)
    applied = plans.apply_relational_changes(wh.demand, wh.raw.changes)
    reqs = []
    for r in typed.collect():
        d = r.asDict()
        d["valid"] = True if d["action"] == "delete" else d["reject_reason"] is None
        for m in MEASURES:
            if d[m] is not None:
                d[m] = float(round(__import__("decimal").Decimal(repr(d[m])), 2))
        reqs.append(d)
    table = [r.asDict() for r in wh.demand.collect()]
    state, statuses = replay(table, reqs)
    got_status = {r["change_id"]: r["status"] for r in applied.statuses.collect()}
    assert got_status == statuses
    got = {(r["area_code"], r["ts"]): {m: r[m] for m in MEASURES} for r in applied.table.collect()}
    assert got.keys() == state.keys()
    assert got == state


def test_document_patch_replaces_whole_fields(spark):
    docs = spark.createDataFrame(
        [("A|2022-01-01T00:00:00Z", "A", T0, (1.0, 2.0, 3.0), {"solar": 1.0}, [])],
        "_id string, area_code string, timestamp timestamp, "
        "demand struct<total_load_actual double, price_actual double, price_day_ahead double>, "
        "generation map<string,double>, weather array<struct<city string, temp double, pressure double, humidity double, wind_speed double, clouds_all double>>",
    )
    log = spark.createDataFrame(
        [
            (1, T0, "document", "patch", "A", "A|2022-01-01T00:00:00Z", json.dumps({"demand": {"total_load_actual": 9.0}, "timestamp": "2022-01-01T05:00:00Z"})),
            (2, T0 + timedelta(minutes=1), "document", "create", "A", None, json.dumps({"timestamp": "2022-01-01T00:00:00Z", "demand": {"total_load_actual": 1.0}})),
            (3, T0 + timedelta(minutes=2), "document", "create", "A", None, json.dumps({"timestamp": "2022-01-02T00:00:00Z", "demand": {"total_load_actual": 4.0, "extra": 1}})),
            (4, T0 + timedelta(minutes=3), "document", "delete", "A", "A|missing", None),
        ],
        "change_id long, received_at timestamp, store string, action string, area_code string, record_id string, body string",
    )
    applied = plans.apply_document_changes(docs, log)
    statuses = {r["change_id"]: r["status"] for r in applied.statuses.collect()}
    assert statuses == {1: "ok", 2: "conflict", 3: "ok", 4: "not_found"}
    out = {r["_id"]: r for r in applied.table.collect()}
    first = out["A|2022-01-01T00:00:00Z"]
    assert first["demand"]["total_load_actual"] == 9.0 and first["demand"]["price_actual"] is None
    assert first["timestamp"] == datetime(2022, 1, 1, 5)
    assert first["generation"] == {"solar": 1.0}
    assert out["A|2022-01-02T00:00:00Z"]["weather"] == []
