"""Deletes with referential actions, updates and the device touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.brute import rows, spark_rows
from vocalytics.plans import maintenance
from vocalytics.schema import LOAD_ORDER
from vocalytics.sources.tables import new_folder, read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def python_cascade(folder, gone_users):
    t = {s.name: rows(folder, s.name) for s in LOAD_ORDER}
    removed = {"users": {r["user_id"] for r in t["users"] if r["user_id"] in gone_users}}
    for s in LOAD_ORDER[1:]:
        fks = [fk for fk in s.foreign_keys if fk.parent in removed and fk.on_delete == "cascade"]
        if not fks:
            continue
        k = s.primary_key
        removed[s.name] = {
            tuple(r[c] for c in k) if len(k) > 1 else r[k[0]]
            for r in t[s.name]
            if any(r[fk.column] in removed[fk.parent] for fk in fks)
        }
    return removed


def test_set_null_keeps_interactions(spark, folder):
    out = new_folder(spark, "test_retire")
    tables = {n: read_raw(spark, folder, n) for n in ("skills", "interactions", "user_skills", "skill_usage")}
    result = maintenance.retire_skills(tables, F.col("skill_id") % 10 == 0, out)
    gone = {r["skill_id"] for r in rows(folder, "skills") if r["skill_id"] % 10 == 0}
    inter = rows(folder, "interactions")
    cleared = {(r["interaction_id"], r["skill_id"]) for r in inter if r["skill_id"] in gone}
    got = {(r["id1"], r["id2"]) for r in spark_rows(result) if r["action"] == "set_null"}
    assert got == cleared
    after = spark.read.parquet(f"{out}/interactions.parquet")
    assert after.count() == len(inter)
    assert after.where(F.col("skill_id").isin(list(gone))).count() == 0 if gone else True


def test_delete_device_cascades_to_links(spark, folder):
    name = "Kitchen Speaker"
    removed, before, after = maintenance.delete_devices_by_name(
        read_raw(spark, folder, "devices"), read_raw(spark, folder, "device_commands"), name,
        new_folder(spark, "test_delete_device"),
    )
    devs = {r["device_id"] for r in rows(folder, "devices") if r["device_name"] == name}
    links = {(r["device_id"], r["command_id"]) for r in rows(folder, "device_commands") if r["device_id"] in devs}
    got = spark_rows(removed)
    assert {r["id1"] for r in got if r["table_name"] == "devices"} == devs
    assert {(r["id1"], r["id2"]) for r in got if r["table_name"] == "device_commands"} == links
    assert before == len(devs) and after == 0


def test_touch_device_audits_every_match(spark, folder):
    name, ts, now = "Bedroom Display", dt.datetime(2026, 12, 2), dt.datetime(2027, 1, 1, 12)
    audit = maintenance.touch_devices(
        read_raw(spark, folder, "devices"), name, ts, now, new_folder(spark, "test_touch")
    )
    want = sorted((r for r in rows(folder, "devices") if r["device_name"] == name), key=lambda r: r["device_id"])
    got = sorted(spark_rows(audit), key=lambda r: r["audit_id"])
    assert [r["audit_id"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["device_id"], r["user_id"], r["old_last_used"]) for r in got] == [
        (r["device_id"], r["user_id"], r["last_used"]) for r in want
    ]
    assert all(r["new_last_used"] == ts and r["change_timestamp"] == now for r in got)
