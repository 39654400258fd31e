"""Bulk loads and constraint checks, against direct Python rule checks."""

import pytest

from tests.brute import rows, spark_rows
from vocalytics.plans import checks, loading
from vocalytics.schema import LOAD_ORDER, SPECS
from vocalytics.sources.tables import new_folder, read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _cut(v, n):
    if v is None or len(v) <= n:
        return v, False
    if len(v.rstrip(" ")) <= n:
        return v[:n], False
    return v, True


def python_load(folder, loaded_parents):
    """Expected loaded rows for every table, parents first."""
    out = {}
    for s in LOAD_ORDER:
        raw = rows(folder, s.name)
        distinct = list({repr(tuple(r[c] for c in s.column_names)): r for r in raw}.values())
        prepared = []
        for r in distinct:
            r = dict(r)
            bad_len = False
            for c, n in s.lengths.items():
                r[c], over = _cut(r[c], n)
                bad_len |= over
            prepared.append((r, bad_len))
        key_count = {}
        for r, _ in prepared:
            k = tuple(r[c] for c in s.primary_key)
            key_count[k] = key_count.get(k, 0) + 1
        email_count = {}
        for r, _ in prepared:
            for c in s.unique:
                if r[c] is not None:
                    email_count[r[c]] = email_count.get(r[c], 0) + 1
        ok = []
        for r, bad_len in prepared:
            if bad_len or any(r[c] is None for c in s.not_null):
                continue
            if key_count[tuple(r[c] for c in s.primary_key)] > 1:
                continue
            if any(r[c] is not None and email_count[r[c]] > 1 for c in s.unique):
                continue
            if any(
                r[fk.column] is not None and r[fk.column] not in out[fk.parent]["keys"] for fk in s.foreign_keys
            ):
                continue
            ok.append(r)
        out[s.name] = {"rows": ok, "keys": {r[s.primary_key[0]] for r in ok}, "raw": len(raw), "distinct": len(distinct)}
    return out


@pytest.fixture(scope="module")
def expected(folder):
    return python_load(folder, {})


def test_reload_tables_loads_parents_first(spark, folder, expected):
    root = new_folder(spark, "test_reload")
    report = {r["table_name"]: r for r in spark_rows(loading.reload_tables(spark, folder, root))}
    from vocalytics.sources.tables import TableStore

    store = TableStore(spark, root)
    for s in LOAD_ORDER:
        e = expected[s.name]
        got = sorted(repr(tuple(r[c] for c in s.column_names)) for r in spark_rows(store.read(s.name)))
        want = sorted(repr(tuple(r[c] for c in s.column_names)) for r in e["rows"])
        assert got == want, s.name
        r = report[s.name]
        assert r["rows_read"] == e["raw"]
        assert r["rows_loaded"] == len(e["rows"])
        assert r["rows_repeated"] == e["raw"] - e["distinct"]
        assert r["rows_read"] == r["rows_loaded"] + r["rows_repeated"] + r["rows_quarantined"]
    for a in ("user_audit_log", "device_usage_audit"):
        assert store.read(a).count() == 0


def test_load_one_table_with_its_parents(spark, folder, expected):
    got = loading.run_load_device_commands(spark, folder)
    assert got.count() == len(expected["device_commands"]["rows"])
    assert got.columns == SPECS["device_commands"].column_names


def test_quarantine_names_rules(spark, folder):
    out = new_folder(spark, "test_quarantine")
    loaded = loading.load_with_parents(spark, folder, "users", out)
    q = spark.read.parquet(f"{out}/quarantine/users.parquet")
    assert set(r["rule"] for r in q.select("rule").distinct().collect()) <= set(loading.RULES)
    raw_distinct = read_raw(spark, folder, "users").distinct().count()
    assert q.count() + loaded["users"].count() == raw_distinct


def test_validate_batch_lists_each_violation_once(spark, folder):
    v = checks.run_batch_violations(spark, folder)
    assert v.count() == v.distinct().count()
    tables = {s.name: rows(folder, s.name) for s in LOAD_ORDER}
    want = set()
    parent_keys = {s.name: {p[s.primary_key[0]] for p in tables[s.name]} for s in LOAD_ORDER}
    for s in LOAD_ORDER:
        k = s.primary_key
        counts = {}
        for r in tables[s.name]:
            key = tuple(r[c] for c in k)
            counts[key] = counts.get(key, 0) + 1
        key_of = lambda r: (r[k[0]], r[k[1]] if len(k) > 1 else None)
        for key, n in counts.items():
            if n > 1 and all(x is not None for x in key):
                want.add((s.name, "primary_key", key[0], key[1] if len(k) > 1 else None, ",".join(k)))
        for r in tables[s.name]:
            for c in s.not_null:
                if r[c] is None:
                    want.add((s.name, "not_null", *key_of(r), c))
            for c, n in s.lengths.items():
                if r[c] is not None and len(r[c].rstrip(" ")) > n:
                    want.add((s.name, "length", *key_of(r), c))
            for fk in s.foreign_keys:
                if r[fk.column] is not None and r[fk.column] not in parent_keys[fk.parent]:
                    want.add((s.name, "foreign_key", *key_of(r), fk.column))
        for c in s.unique:
            vals = {}
            for r in tables[s.name]:
                if r[c] is not None:
                    vals[r[c]] = vals.get(r[c], 0) + 1
            for r in tables[s.name]:
                if r[c] is not None and vals[r[c]] > 1:
                    want.add((s.name, "unique", *key_of(r), c))
    got = {(r["table_name"], r["rule"], r["key1"], r["key2"], r["column_name"]) for r in v.collect()}
    assert got == want


def test_require_valid_refuses_a_bad_batch(spark, folder):
    tables = {s.name: read_raw(spark, folder, s.name) for s in LOAD_ORDER}
    with pytest.raises(checks.InvalidBatch):
        checks.require_valid(tables)


def test_batch_is_committed_whole_or_not_at_all(spark, folder):
    from vocalytics.sources.tables import TableStore, new_folder

    store = TableStore(spark, new_folder(spark, "test_batches"))
    raw = {s.name: read_raw(spark, folder, s.name) for s in LOAD_ORDER}
    assert not checks.commit_batch(raw, store).isEmpty()
    assert store.current() is None
    # One account made up for the test, and no other rows.
    valid = {n: t.limit(0) for n, t in raw.items()}
    valid["users"] = spark.createDataFrame([(1, "Ann", "ann@x", None, None, None)], raw["users"].schema)
    assert checks.commit_batch(valid, store).isEmpty()
    first = store.current()
    assert store.read("users").count() == 1
    assert not checks.commit_batch(raw, store).isEmpty()
    assert store.current() == first
    assert checks.commit_batch(valid, store).isEmpty()
    assert store.current() not in (None, first)


def test_length_report(spark, folder):
    got = {(r["table_name"], r["column_name"]): r for r in spark_rows(checks.run_length_report(spark, folder))}
    assert len(got) == 12
    for t in checks.LENGTH_TABLES:
        s = SPECS[t]
        data = rows(folder, t)
        for c, n in s.lengths.items():
            over = sum(1 for r in data if r[c] is not None and len(r[c].rstrip(" ")) > n)
            trimmed = sum(1 for r in data if r[c] is not None and len(r[c]) > n and len(r[c].rstrip(" ")) <= n)
            assert (got[(t, c)]["over_rows"], got[(t, c)]["trimmed_rows"], got[(t, c)]["max_chars"]) == (over, trimmed, n)


def test_append_checked_is_all_or_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up accounts and devices for the test.
    users = spark.createDataFrame(
        [(121, "Ana", "ana@x", None, None, "Roswick"), (122, "Bo", "bo@x", None, None, "Glenhaven")],
        SPECS["users"].struct,
    )
    devices = spark.createDataFrame([(345, "Den", "M1", 121, None, None)], SPECS["devices"].struct)
    path = str(tmp_path / "devices.parquet")
    devices.write.parquet(path)
    tables = {"users": users, "devices": spark.read.parquet(path)}
    good = spark.createDataFrame([(346, "Car", "M2", 122, None, None)], SPECS["devices"].struct)
    assert checks.append_checked(tables, "devices", good, path).count() == 2
    tables["devices"] = spark.read.parquet(path)
    # One row is fine, the other names an owner that does not exist.
    bad = spark.createDataFrame(
        [(347, "Hall", "M3", 121, None, None), (348, "Porch", "M3", 130, None, None)], SPECS["devices"].struct
    )
    with pytest.raises(checks.InvalidBatch):
        checks.append_checked(tables, "devices", bad, path)
    assert spark.read.parquet(path).count() == 2
    dup = spark.createDataFrame([(345, "Again", "M1", 121, None, None)], SPECS["devices"].struct)
    with pytest.raises(checks.InvalidBatch):
        checks.append_checked(tables, "devices", dup, path)
    assert spark.read.parquet(path).where(F.col("device_id") == 345).count() == 1


def test_update_checked_refuses_new_violations(spark):
    from pyspark.sql import functions as F

    # Made-up accounts, devices and links for the test.
    users = spark.createDataFrame(
        [(121, "Ana", "ana@x", None, None, "Roswick"), (122, "Bo", "bo@x", None, None, "Glenhaven")],
        SPECS["users"].struct,
    )
    devices = spark.createDataFrame(
        [(345, "Den", "M1", 121, None, None), (346, "Car", "M2", 122, None, None)], SPECS["devices"].struct
    )
    empty = {n: spark.createDataFrame([], SPECS[n].struct) for n in ("voice_commands", "interactions", "user_skills", "skills", "device_commands", "skill_usage")}
    tables = {"users": users, "devices": devices, **empty}
    ok = checks.update_checked(tables, "devices", {"user_id": F.lit(122)}, F.col("device_id") == 345)
    assert ok["devices"].where("user_id = 122").count() == 2
    with pytest.raises(checks.InvalidBatch):
        checks.update_checked(tables, "devices", {"user_id": F.lit(999)}, F.col("device_id") == 345)
    with pytest.raises(checks.InvalidBatch):
        checks.update_checked(tables, "users", {"user_id": F.lit(500)}, F.col("user_id") == 121)
    with pytest.raises(checks.InvalidBatch):
        checks.update_checked(tables, "users", {"email": F.lit("bo@x")}, F.col("user_id") == 121)
    renamed = checks.update_checked(tables, "users", {"name": F.lit("Anna")}, F.col("user_id") == 121)
    assert renamed["users"].where("name = 'Anna'").count() == 1


def test_whole_rows_are_shuffled_once(spark):
    # Made-up interactions: a repeat, a key with two rows, and references that lead nowhere.
    rows = [(1, 7, 5, 9), (1, 7, 5, 9), (2, 7, 5, None), (2, 7, 5, 9), (3, 8, 5, 9), (4, 7, 5, None), (5, 7, 6, 8)]
    raw = spark.createDataFrame(rows, "interaction_id long, user_id long, command_id long, skill_id long")
    raw = raw.selectExpr("*", "1 AS duration", "DATE'2026-01-02' AS interaction_date")
    parents = {n: spark.createDataFrame([(k,)], f"{c} long") for n, c, k in (("users", "user_id", 7), ("voice_commands", "command_id", 5), ("skills", "skill_id", 9))}
    judged = loading.judge(raw, SPECS["interactions"], parents)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(interaction_id") == 1
    assert sorted((r.interaction_id, r.rules) for r in judged.collect()) == [
        (1, []), (2, ["primary_key"]), (2, ["primary_key"]), (3, ["foreign_key"]), (4, []), (5, ["foreign_key"])
    ]
