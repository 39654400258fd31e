"""Results by the wall clock don't depend on the session's time zone."""

import datetime as dt

import pytest

from vocalytics.functions.times import wall_clock_micros
from vocalytics.streaming.sessions import sessions

#: Around both clock changes of New York in 2024.
TIMES = [dt.datetime(2024, 3, 10, h, m) for h, m in ((1, 50), (2, 10), (3, 20))] + [
    dt.datetime(2024, 11, 3, h, m) for h, m in ((0, 50), (1, 10), (2, 20))
]


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_sessions_and_micros_across_clock_changes(new_york):
    rows = [(k, 1, t) for k, t in enumerate(TIMES)]
    commands = new_york.createDataFrame(rows, "command_id long, user_id long, command_ts timestamp_ntz")
    micros = [r[0] for r in commands.orderBy("command_id").select(wall_clock_micros("command_ts")).collect()]
    assert micros == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in TIMES]
    assert sorted(r.commands for r in sessions(commands).collect()) == [1, 1, 2, 2]
