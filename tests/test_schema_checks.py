"""Schema discovery, drift and validation against plain-Python brute force."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from eventlake.operators import schema as schema_ops
from eventlake.sources import tables


def _family(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    return None


def _admits(declared, fam):
    if declared == "string":
        return fam == "string"
    if declared == "integer":
        return fam == "integer"
    return fam in ("integer", "decimal")


def _object(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _declared(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "topic_schemas.parquet")).to_pylist()
    fields = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["topic"], r["schema_version"], r["field_position"])):
        fields[(r["topic"], r["schema_version"])].append((r["field_name"], r["field_type"], r["required"]))
    return fields


def _version(fields, topic, ev):
    versions = sorted(v for t, v in fields if t == topic)
    raw = ev.get("schema_version")
    if isinstance(raw, int) and not isinstance(raw, bool) and raw in versions:
        return raw, raw
    return None, (versions[-1] if versions else None)


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_discovery(spark, tables_dir):
    want = collections.Counter()
    for r in _rows(tables_dir, "bronze_lines"):
        ev = _object(r["value"])
        for k, v in (ev or {}).items():
            if _family(v):
                want[(r["topic"], k, _family(v))] += 1
    got = schema_ops.schema_discovery(tables.bronze_lines(spark, tables_dir)).collect()
    assert {(r.topic, r.field, r.type): r.n_present for r in got} == dict(want)


def test_drift(spark, tables_dir):
    fields = _declared(tables_dir)
    want = collections.Counter()
    for r in _rows(tables_dir, "bronze_lines"):
        ev = _object(r["value"])
        if ev is None:
            continue
        reported, checked = _version(fields, r["topic"], ev)
        decl = fields.get((r["topic"], checked), [])
        names = {n for n, _, _ in decl}
        for k, v in ev.items():
            if v is not None and k not in names:
                want[(r["topic"], reported, k, "added")] += 1
        for name, ftype, required in decl:
            v = ev.get(name)
            if required and v is None:
                want[(r["topic"], reported, name, "missing")] += 1
            if v is not None and not _admits(ftype, _family(v)):
                want[(r["topic"], reported, name, "retyped")] += 1
    declared = tables.topic_schemas(spark, tables_dir)
    got = schema_ops.schema_drift(tables.bronze_lines(spark, tables_dir), declared).collect()
    assert {(r.topic, r.schema_version, r.field, r.status): r.n_events for r in got} == dict(want)


def _problems(fields, topic, value):
    ev = _object(value)
    if ev is None:
        return ["not_object"]
    reported, checked = _version(fields, topic, ev)
    codes = set()
    if reported is None:
        codes.add("unknown_version")
    for name, ftype, required in fields.get((topic, checked), []):
        v = ev.get(name)
        if required and v is None:
            codes.add(f"missing:{name}")
        if v is not None and not _admits(ftype, _family(v)):
            codes.add(f"retyped:{name}")
    t = ev.get("event_time")
    if isinstance(t, str):
        import re
        import datetime as dt
        ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", t)
        if ok:
            try:
                dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S")
                zone = ok.group(2)
                if zone != "Z" and (int(zone[1:3]) > 18 or int(zone[4:6]) > 59):
                    ok = None
            except ValueError:
                ok = None
        if not ok:
            codes.add("bad_time")
    return sorted(codes)


def test_validation(spark, tables_dir):
    fields = _declared(tables_dir)
    want = {(r["topic"], r["msg_partition"], r["msg_offset"]): _problems(fields, r["topic"], r["value"])
            for r in _rows(tables_dir, "topic_messages")}
    declared = tables.topic_schemas(spark, tables_dir)
    got = schema_ops.validate_messages(tables.topic_messages(spark, tables_dir), declared).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.problems == want[(r.topic, r.msg_partition, r.msg_offset)], r
        assert r.valid == (not r.problems)


def test_drift_on_undeclared_topic_and_quoted_version(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    declared = tables.topic_schemas(spark, tables_dir)
    # Made-up events: one on a topic with no declared schema, one whose
    # schema_version is quoted text, one with a version nobody declared.
    rows = [
        ("refund-events", '{"refund_id": "R1", "amount": 5, "note": null}'),
        ("order-events", '{"schema_version": "2", "event_id": "e1", "order_items_count": 1.5}'),
        ("order-events", '{"schema_version": 7, "event_id": "e2"}'),
    ]
    lines = spark.createDataFrame(rows, "topic string, value string")
    got = {(r.topic, r.schema_version, r.field, r.status): r.n_events
           for r in schema_ops.schema_drift(lines, declared).collect()}
    assert got[("refund-events", None, "refund_id", "added")] == 1
    assert got[("refund-events", None, "amount", "added")] == 1
    assert ("refund-events", None, "note", "added") not in got
    assert got[("order-events", None, "schema_version", "retyped")] == 1
    assert got[("order-events", None, "order_items_count", "retyped")] == 1
    assert got[("order-events", None, "order_id", "missing")] == 2
    assert not any(k[1] is not None for k in got)
