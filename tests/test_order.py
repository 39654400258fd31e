"""Sorted listings: every sort key, nulls included. All rows are made up for the tests."""

from vocalytics.plans import business


def test_skills_by_rating_order(spark):
    rows = [(1, 3.0), (4, 5.0), (2, 5.0), (3, None), (5, 1.5)]
    skills = spark.createDataFrame(rows, "skill_id long, user_rating double").selectExpr(
        "*", "'s' AS skill_name", "'c' AS skill_category", "1 AS launch_count", "'d' AS developer"
    )
    assert [r["skill_id"] for r in business.skills_by_rating(skills).collect()] == [3, 2, 4, 1, 5]


def test_device_command_pairs_order(spark):
    devices = spark.createDataFrame([(1, "b"), (1, None), (1, "a")], "user_id long, device_name string")
    commands = spark.createDataFrame([(1, "y"), (1, None), (1, "x")], "user_id long, command_text string")
    got = [tuple(r) for r in business.device_command_pairs(devices, commands).collect()]
    assert got == [(d, c) for d in ("a", "b", None) for c in ("x", "y", None)]


def test_models_by_location_order(spark):
    users = spark.createDataFrame([(1, "Oslo"), (2, "Bern"), (3, None)], "user_id long, location string")
    owned = [(1, "m"), (1, "k"), (1, "z"), (1, "z"), (1, None), (2, "m"), (3, "a")]
    devices = spark.createDataFrame(
        [(i, user, model) for i, (user, model) in enumerate(owned)], "device_id long, user_id long, device_model string"
    )
    got = [tuple(r) for r in business.models_by_location(devices, users).collect()]
    assert got == [
        ("Bern", "m", 1), ("Oslo", "z", 2), ("Oslo", "k", 1), ("Oslo", "m", 1), ("Oslo", None, 1), (None, "a", 1)
    ]


def test_equal_device_command_pairs_are_repeated_in_order(spark):
    devices = spark.createDataFrame([(1, "b")] * 3 + [(2, "a"), (2, "b"), (3, "c")], "user_id long, device_name string")
    commands = spark.createDataFrame([(1, "x")] * 5 + [(2, "x")] * 2 + [(2, "w")], "user_id long, command_text string")
    got = [tuple(r) for r in business.device_command_pairs(devices, commands, rows_per_piece=4).collect()]
    assert got == [("a", "w")] + [("a", "x")] * 2 + [("b", "w")] + [("b", "x")] * 17
