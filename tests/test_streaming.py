"""Streams fed in several files, stopped and restarted, equal the batch results."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.duck import assert_same, connect
from vocalytics.sources.tables import read_raw
from vocalytics.streaming import exchanges, jobs, model_counts, updates
from vocalytics.streaming.sessions import sessions


def _split(src: str, order: str, parts: int, redeliver: bool) -> list[pa.Table]:
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    chunks = [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    if redeliver:
        # A later file repeats some rows of the first one, as a feed that
        # delivers twice would.
        chunks.append(chunks[0].slice(0, max(1, chunks[0].num_rows // 5)))
    return chunks


class Feed:
    def __init__(self, chunks):
        self.dir = tempfile.mkdtemp(prefix="feed-")
        self.staged = tempfile.mkdtemp(prefix="staged-")
        self.chunks = chunks
        for i, c in enumerate(chunks):
            p = os.path.join(self.staged, f"part-{i:03d}.parquet")
            pq.write_table(c, p)
            os.utime(p, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    def release(self, upto: int):
        for i in range(upto):
            name = f"part-{i:03d}.parquet"
            if not os.path.exists(os.path.join(self.dir, name)):
                shutil.copy2(os.path.join(self.staged, name), os.path.join(self.dir, name))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def _run_in_two_goes(feed, run):
    feed.release(2)
    run()
    feed.release(len(feed.chunks))
    return run()


def test_dedup_stream_writes_each_command_once(spark, folder):
    feed = Feed(_split(f"{folder}/voice_commands.parquet", "command_ts", 3, True))
    state = tempfile.mkdtemp(prefix="dedup-")
    out = _run_in_two_goes(
        feed, lambda: jobs.dedup_commands_stream(spark, feed.dir, f"{state}/out", f"{state}/ck", 1)
    )
    assert_same(out, connect(folder), jobs.DEDUP_COMMANDS_SQL)


def test_hourly_stream(spark, folder):
    feed = Feed(_split(f"{folder}/voice_commands.parquet", "command_id", 3, True))
    state = tempfile.mkdtemp(prefix="hourly-")
    out = _run_in_two_goes(feed, lambda: jobs.commands_per_hour_stream(spark, feed.dir, state, 1))
    assert_same(out, connect(folder), jobs.HOURLY_SQL)


def test_sliding_stream(spark, folder):
    feed = Feed(_split(f"{folder}/voice_commands.parquet", "command_id", 3, True))
    state = tempfile.mkdtemp(prefix="sliding-")
    out = _run_in_two_goes(
        feed, lambda: jobs.commands_sliding_stream(spark, feed.dir, state, max_files_per_trigger=1)
    )
    assert_same(out, connect(folder), jobs.SLIDING_SQL)


def test_rollup_stream(spark, folder):
    feed = Feed(_split(f"{folder}/interactions.parquet", "interaction_id", 3, True))
    state = tempfile.mkdtemp(prefix="rollup-")
    out = _run_in_two_goes(feed, lambda: jobs.interaction_rollup_stream(spark, feed.dir, state, 1))
    assert_same(out, connect(folder), jobs.ROLLUP_SQL)


def _python_sessions(folder, gap=dt.timedelta(minutes=30)):
    t = pq.read_table(f"{folder}/voice_commands.parquet").to_pylist()
    seen, by_user = set(), {}
    for r in t:
        if r["command_id"] in seen or r["command_ts"] is None:
            continue
        seen.add(r["command_id"])
        by_user.setdefault(r["user_id"], []).append(r["command_ts"])
    out = set()
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for x in ts[1:]:
            if x - prev > gap:
                out.add((u, start, prev, n))
                start, n = x, 0
            prev = x
            n += 1
        out.add((u, start, prev, n))
    return out


def test_sessions_batch_and_stream(spark, folder):
    want = _python_sessions(folder)
    batch = sessions(read_raw(spark, folder, "voice_commands"), rows_per_bucket=50)
    assert {tuple(r) for r in batch.collect()} == want
    # Files by user give rows days older than rows already seen: late data.
    feed = Feed(_split(f"{folder}/voice_commands.parquet", "user_id", 3, True))
    state = tempfile.mkdtemp(prefix="sessions-")
    out = _run_in_two_goes(feed, lambda: jobs.user_sessions_stream(spark, feed.dir, state, max_files_per_trigger=1))
    assert {tuple(r) for r in out.collect()} == want


def test_exchange_stream_in_any_order(spark, folder):
    commands = Feed(_split(f"{folder}/voice_commands.parquet", "command_ts", 3, True))
    interactions = Feed(_split(f"{folder}/interactions.parquet", "user_id", 3, True))
    state = tempfile.mkdtemp(prefix="exchanges-")

    def run():
        return exchanges.exchange_stream(spark, commands.dir, interactions.dir, f"{state}/out", f"{state}/ck", 1)

    # Interactions arrive long before some of their commands, and after others.
    interactions.release(2)
    commands.release(1)
    run()
    commands.release(len(commands.chunks))
    interactions.release(len(interactions.chunks))
    assert_same(run(), connect(folder), exchanges.EXCHANGES_SQL)


def test_exchanges_are_filed_by_arrival_and_keep_no_other_state(spark, folder):
    commands = Feed(_split(f"{folder}/voice_commands.parquet", "command_ts", 2, True))
    interactions = Feed(_split(f"{folder}/interactions.parquet", "user_id", 1, False))
    state = tempfile.mkdtemp(prefix="exchanges-")
    interactions.release(1)
    found = []
    for released in (1, 2, 3):
        commands.release(released)
        found.append(exchanges.exchange_stream(spark, commands.dir, interactions.dir, f"{state}/out", f"{state}/ck").count())
    batches = [spark.read.parquet(f"{state}/out/batch={k}").count() for k in range(3)]
    # The third file only repeats commands.
    assert batches == [found[0], found[1] - found[0], 0] and 0 < found[0] < found[1] == found[2]
    assert not [name for name, _, _ in os.walk(state) if name.endswith("/state")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_live_counts_equal_a_full_count_after_any_part_of_the_logs(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    users, devices = read_raw(spark, folder, "users"), read_raw(spark, folder, "devices")
    feeds = {log: Feed(_split(f"{folder}/{log}.parquet", "change_id", 3, True)) for log in ("user_changes", "device_changes")}
    state = tempfile.mkdtemp(prefix="counts-")
    for released in ({"user_changes": 1, "device_changes": 2}, {"user_changes": 4, "device_changes": 2}, {"user_changes": 4, "device_changes": 4}):
        con = connect(folder)
        for log, n in released.items():
            feeds[log].release(n)
            con.execute(f"CREATE OR REPLACE VIEW {log} AS SELECT * FROM read_parquet('{feeds[log].dir}/*.parquet')")
        out = model_counts.live_model_counts(users, devices, *(f.dir for f in feeds.values()), state, 1)
        assert_same(out, con, model_counts.LIVE_MODEL_COUNTS_SQL)


def test_live_counts_and_audits_keep_no_state_beside_their_tables(spark, tiny):
    users, devices = read_raw(spark, tiny, "users"), read_raw(spark, tiny, "devices")
    logs, state = [f"{tiny}/{log}.parquet" for log in ("user_changes", "device_changes")], tempfile.mkdtemp(prefix="counts-")
    assert_same(model_counts.live_model_counts(users, devices, *logs, f"{state}/counts"), connect(tiny), model_counts.LIVE_MODEL_COUNTS_SQL)
    assert updates.user_audit_stream(spark, users, logs[0], f"{state}/users").count() > 0
    assert not [name for name, _, _ in os.walk(state) if name.endswith("/state")]
