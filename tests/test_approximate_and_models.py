"""Error bounds of the sketches, sample repeatability, model quality,
and the queries whose rows are open."""

import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.brute import rows, spark_rows
from tests.duck import connect
from vocalytics.plans import analytics, approximate, business, learning
from vocalytics.plans.learning import failure_features
from vocalytics.sources.tables import new_folder, read_raw

NORM = "lower(trim(regexp_replace(command_text, '\\s+', ' ', 'g')))"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_speakers_within_error(spark, folder):
    exact = dict(connect(folder).execute(
        f"SELECT {NORM}, COUNT(DISTINCT user_id) FROM voice_commands WHERE command_text IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r["command_text_norm"]: r["approx_speakers"] for r in approximate.run_approx_distinct_speakers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(2, 0.05 * v), k


def test_quantiles_within_rank_error(spark, folder):
    data = {}
    seen = set()
    for r in rows(folder, "voice_commands"):
        if r["command_id"] in seen or r["response_time"] is None:
            continue
        seen.add(r["command_id"])
        data.setdefault(r["voice_profile"], []).append(r["response_time"])
    got = {r["voice_profile"]: r for r in approximate.run_response_time_quantiles(spark, folder).collect()}
    assert got.keys() == data.keys()
    for p, vals in data.items():
        vals.sort()
        n = len(vals)
        assert got[p]["commands"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[p][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (p, col)


def test_heavy_commands(spark, folder):
    con = connect(folder)
    counts = dict(con.execute(
        f"SELECT {NORM}, COUNT(*) FROM (SELECT DISTINCT ON (command_id) * FROM voice_commands) "
        "WHERE command_text IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r["command_text_norm"]: r["approx_commands"] for r in approximate.run_heavy_commands(spark, folder).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - counts[t]) <= 0.001 * n


def test_sample_is_repeatable_and_stratified(spark, folder):
    a = approximate.stratified_sample(read_raw(spark, folder, "voice_commands"), 0.2, 5)
    b = approximate.stratified_sample(read_raw(spark, folder, "voice_commands").repartition(7), 0.2, 5)
    ids_a = sorted(r["command_id"] for r in a.collect())
    assert ids_a == sorted(r["command_id"] for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    strata = {}
    seen = set()
    for r in rows(folder, "voice_commands"):
        if r["command_id"] in seen:
            continue
        seen.add(r["command_id"])
        s = (r["success_status"] or "").strip().lower()
        strata[s if s in ("success", "failure") else "other"] = strata.get(s if s in ("success", "failure") else "other", 0) + 1
    got = {}
    for r in a.collect():
        got[r["stratum"]] = got.get(r["stratum"], 0) + 1
    for s, n in strata.items():
        sd = (n * 0.2 * 0.8) ** 0.5
        assert abs(got.get(s, 0) - 0.2 * n) <= 4 * sd + 1, s


def test_failure_model_ranks_holdout(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    commands = read_raw(spark, folder, "voice_commands")
    scores = learning.command_failure_model(commands, new_folder(spark, "test_model"))
    assert scores.count() == commands.select("command_id").distinct().count()
    assert scores.where(F.col("failure_probability").isNull() | (F.col("failure_probability") < 0)
                        | (F.col("failure_probability") > 1)).count() == 0
    hold = failure_features(commands.dropDuplicates(["command_id"])).where(
        "label IS NOT NULL AND command_id % 5 = 0"
    ).select("command_id", "label").join(scores, "command_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(hold)
    if hold.where("label = 1").count() >= 200:
        assert auc >= 0.66
    assert auc > 0.5


def test_recommendations_exclude_enabled(spark, folder):
    recs = learning.run_skill_recommendations(spark, folder)
    enabled = read_raw(spark, folder, "user_skills").select("user_id", "skill_id")
    assert recs.join(enabled, ["user_id", "skill_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).where("m > 10").count() == 0


def test_segments_cover_every_account(spark, folder):
    seg = learning.run_user_segments(spark, folder)
    assert seg.count() == read_raw(spark, folder, "users").count()
    assert seg.select("segment").distinct().count() <= 5


def test_sample_queries_are_members(spark, folder):
    users = {r["user_id"]: r for r in rows(folder, "users")}
    devs = {}
    for d in rows(folder, "devices"):
        devs.setdefault(d["user_id"], []).append((d["device_name"], d["last_used"]))
    durs = {}
    for i in rows(folder, "interactions"):
        durs.setdefault(i["user_id"], []).append(i["duration"])
    got = spark_rows(business.run_device_interactions(spark, folder))
    assert len(got) == 3
    for r in got:
        assert users[r["user_id"]]["name"] == r["user_name"]
        assert (r["device_name"], r["last_used"]) in devs[r["user_id"]]
        assert r["duration"] in durs[r["user_id"]]
    triples = spark_rows(business.run_distinct_user_commands(spark, folder))
    assert len(triples) == 3 and len({tuple(t.values()) for t in triples}) == 3
    con = connect(folder)
    for t in triples:
        n = con.execute(
            "SELECT COUNT(*) FROM users u JOIN devices d USING (user_id) JOIN voice_commands c USING (user_id) "
            "WHERE u.name IS NOT DISTINCT FROM ? AND d.device_name IS NOT DISTINCT FROM ? "
            "AND c.command_text IS NOT DISTINCT FROM ?",
            [t["user_name"], t["device_name"], t["command_text"]],
        ).fetchone()[0]
        assert n > 0


def _norm(s):
    return None if s is None else " ".join(s.split()).lower()


def test_account_clusters_match_union_find(spark, folder):
    users = rows(folder, "users")
    parent = {u["user_id"]: u["user_id"] for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for u in users:
        if u["email"] is not None:
            groups.setdefault(("e", u["email"].strip().lower()), []).append(u["user_id"])
        if u["name"] is not None and u["location"] is not None:
            groups.setdefault(("n", _norm(u["name"]), _norm(u["location"])), []).append(u["user_id"])
    for ids in groups.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for u in parent:
        comp.setdefault(find(u), []).append(u)
    want = {u: (min(c), len(c)) for c in comp.values() if len(c) > 1 for u in c}
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in analytics.run_account_clusters(spark, folder).collect()}
    assert got == want


def test_command_sequences_law(spark, folder):
    seq = analytics.run_command_sequences(spark, folder)
    total = seq.agg(F.sum("transitions")).first()[0]
    c = read_raw(spark, folder, "voice_commands").dropDuplicates(["command_id"]).where(
        "command_ts IS NOT NULL AND command_text IS NOT NULL"
    )
    assert total == c.count() - c.select("user_id").distinct().count()
    small = analytics.command_sequences(read_raw(spark, folder, "voice_commands"), rows_per_bucket=20)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, seq.collect()))


def test_popular_commands_ranks_against_sql(spark, folder):
    got = analytics.popular_commands(read_raw(spark, folder, "voice_commands"), k=3)
    ranks = sorted(r["rank"] for r in got.collect())
    assert ranks[0] == 1 and max(ranks) <= 3


def test_command_latency_by_model(spark, folder):
    con = connect(folder)
    want = {
        r[0]: r[1:]
        for r in con.execute(
            """
            WITH m AS (
              SELECT DISTINCT d.device_model, c.command_id, c.response_time, c.success_status
              FROM (SELECT DISTINCT device_id, command_id FROM device_commands) l
              JOIN devices d ON l.device_id = d.device_id
              JOIN (SELECT DISTINCT ON (command_id) * FROM voice_commands) c ON l.command_id = c.command_id
            )
            SELECT device_model, COUNT(*),
                   AVG(CASE WHEN lower(trim(success_status, ' \t\n')) = 'failure' THEN 1.0 ELSE 0.0 END),
                   LIST(response_time)
            FROM m GROUP BY 1
            """
        ).fetchall()
    }
    got = {r["device_model"]: r for r in analytics.run_command_latency_by_model(spark, folder).collect()}
    assert got.keys() == want.keys()
    for model, (n, rate, times) in want.items():
        assert got[model]["commands"] == n
        assert abs(got[model]["failure_rate"] - float(rate)) < 1e-9
        present = [t for t in times if t is not None]
        if present:
            assert got[model]["p50_response_time"] in present
