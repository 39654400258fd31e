"""The business queries and the two views over users and devices.

Literal values of the original statements are parameters here. Sorting
states the NULL order on every key, and limits without an order take any
rows, which lets Spark stop scanning early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import char_length
from vocalytics.sources.tables import new_folder, read_table, write_table

USER_COLUMNS = ["user_id", "name", "email", "registration_date", "device_type", "location"]
DEVICE_COLUMNS = ["device_id", "device_name", "device_model", "user_id", "last_used", "purchase_date"]

#: Rows that one task repeats and writes, about.
_ROWS_PER_RANGE = 5_000_000

USER_DEVICES_VIEW = "user_devices"
USER_DEVICE_INFO_VIEW = "user_device_info"


def all_users(users: DataFrame) -> DataFrame:
    """Every account with its six columns, as stored."""
    return users.select(*USER_COLUMNS)


def user_contacts(users: DataFrame) -> DataFrame:
    """Contact list: name, email, device type, location and registration date."""
    return users.select("name", "email", "device_type", "location", "registration_date")


def user_devices(users: DataFrame, devices: DataFrame, view: str = USER_DEVICES_VIEW) -> DataFrame:
    """Who owns what; registered as a replaceable temporary view."""
    df = users.select("user_id", "name", "email", "device_type", "location").join(
        devices.select("user_id", "device_name", "device_model"), "user_id"
    )
    df.select("name", "email", "device_type", "location", "device_name", "device_model") \
        .createOrReplaceTempView(view)
    return users.sparkSession.table(view)


def user_device_info(
    users: DataFrame, devices: DataFrame, view: str = USER_DEVICE_INFO_VIEW
) -> DataFrame:
    """Users beside each device they own, as an 11-column replaceable view."""
    u = users.select(
        "user_id",
        F.col("name").alias("user_name"),
        "email",
        "device_type",
        "location",
        "registration_date",
    )
    d = devices.select(
        "user_id", "device_id", "device_name", "device_model", "last_used", "purchase_date"
    )
    u.join(d, "user_id").select(
        "user_id", "user_name", "email", "device_type", "location", "registration_date",
        "device_id", "device_name", "device_model", "last_used", "purchase_date",
    ).createOrReplaceTempView(view)
    return users.sparkSession.table(view)


def users_with_devices(users: DataFrame, devices: DataFrame) -> DataFrame:
    """All user columns, then all device columns; the device's owner column
    is renamed ``device_user_id`` so the result can be written."""
    d = devices.select(
        "device_id",
        "device_name",
        "device_model",
        F.col("user_id").alias("device_user_id"),
        "last_used",
        "purchase_date",
    )
    u = users.select(*USER_COLUMNS)
    return u.join(d, u["user_id"] == d["device_user_id"]).select(
        *USER_COLUMNS,
        "device_id", "device_name", "device_model", "device_user_id", "last_used", "purchase_date",
    )


def skills_by_rating(skills: DataFrame) -> DataFrame:
    """All skills, best rating first (null ratings first), ties by id."""
    return skills.select(
        "skill_id", "skill_name", "skill_category", "launch_count", "user_rating", "developer"
    ).orderBy(F.desc_nulls_first("user_rating"), F.asc_nulls_last("skill_id"))


def device_interactions(
    users: DataFrame, devices: DataFrame, interactions: DataFrame, n: int = 3
) -> DataFrame:
    """Any ``n`` (user, device, interaction) combinations of one user.

    Per-user row counts (combined map-side) give each user's share of the
    product; the at most ``n`` users with the largest shares hold at least
    ``n`` combinations whenever that many exist, so only their rows are
    joined and the full product is never built.
    """
    u = users.select("user_id", F.col("name").alias("user_name"))
    d = devices.select("user_id", "device_name", "last_used")
    i = interactions.select("user_id", "duration")
    share = (
        u.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
        .join(d.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d")), "user_id")
        .join(i.groupBy("user_id").agg(F.count(F.lit(1)).alias("_i")), "user_id")
        .select("user_id", (F.col("_u") * F.col("_d") * F.col("_i")).alias("_p"))
    )
    chosen = [r["user_id"] for r in share.orderBy(F.desc("_p")).limit(n).collect()]
    pick = F.col("user_id").isin(chosen)
    return (
        u.where(pick)
        .join(d.where(pick), "user_id")
        .join(i.where(pick), "user_id")
        .select("user_id", "user_name", "device_name", "last_used", "duration")
        .limit(n)
    )


def distinct_user_commands(
    users: DataFrame, devices: DataFrame, commands: DataFrame, n: int = 3
) -> DataFrame:
    """Any ``n`` distinct (user name, device name, command text) triples.

    Each side is reduced to its distinct (user, value) pairs before the
    fan-out join, which bounds a busy speaker's product by the distinct
    names and texts rather than by rows.
    """
    u = users.select("user_id", F.col("name").alias("user_name")).distinct()
    d = devices.select("user_id", "device_name").distinct()
    c = commands.select("user_id", "command_text").distinct()
    # Within one user the (device name, command text) pairs are already
    # distinct triples, so any user with at least n of them answers alone
    # and the full fan-out is never built.
    per_user = (
        d.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
        .join(c.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c")), "user_id")
        .join(u.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u")), "user_id")
        .where(F.col("_d") * F.col("_c") * F.col("_u") >= n)
        .select("user_id")
        .limit(1)
        .collect()
    )
    if per_user:
        one = per_user[0]["user_id"]
        pick = F.col("user_id") == F.lit(one)
        return (
            u.where(pick).join(d.where(pick), "user_id").join(c.where(pick), "user_id")
            .select("user_name", "device_name", "command_text")
            .limit(n)
        )
    return (
        u.join(d, "user_id")
        .join(c, "user_id")
        .select("user_name", "device_name", "command_text")
        .distinct()
        .limit(n)
    )


def device_command_pairs(
    devices: DataFrame, commands: DataFrame, collation: str | None = None, rows_per_piece: int = 10_000
) -> DataFrame:
    """Every device beside every command its owner spoke, sorted by device
    name and command text, nulls last: by code point, or by ``collation``
    (for example ``"UNICODE"`` or ``"UTF8_LCASE"``) when one is given.

    Equal rows are counted, and only their counts are joined and sorted. Large
    counts are cut into pieces first, so that several tasks repeat their rows.
    """
    d = devices.groupBy("user_id", "device_name").agg(F.count(F.lit(1)).alias("_devices"))
    c = commands.groupBy("user_id", "command_text").agg(F.count(F.lit(1)).alias("_commands"))
    counts = d.join(c, "user_id").groupBy("device_name", "command_text").agg(F.sum(F.col("_devices") * F.col("_commands")).alias("_n"))
    counts = write_table(counts, new_folder(devices.sparkSession, "device_command_counts"))
    rows = counts.agg(F.sum("_n")).first()[0] or 0

    def key(name: str):
        col = F.col(name) if collation is None else F.collate(F.col(name), collation)
        return col.asc_nulls_last()

    size = F.lit(rows_per_piece)
    pieces = counts.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / size))))
    pieces = pieces.withColumn("_rows", F.least(size, F.col("_n") - F.col("_piece") * size).cast("int"))
    order = [key("device_name"), key("command_text"), F.col("_piece")]
    ranges = pieces.repartitionByRange(rows // _ROWS_PER_RANGE + 2, *order).sortWithinPartitions(*order)
    return ranges.select("device_name", "command_text", F.explode(F.array_repeat(F.lit(True), F.col("_rows")))).drop("col")


def devices_in_locations(
    devices: DataFrame, users: DataFrame, locations: Sequence[str] = ("Glenhaven", "Roswick")
) -> DataFrame:
    """Devices whose owner lives in one of ``locations`` (exact match)."""
    u = users.where(F.col("location").isin(list(locations))).select("user_id", "name", "location")
    d = devices.select("user_id", "device_name", "device_model")
    return d.join(u, "user_id").select("device_name", "device_model", "name", "location")


def model_name_length(devices: DataFrame) -> DataFrame:
    """Model name length in code points, spaces included."""
    return devices.select(
        "device_name", char_length("device_model").cast("int").alias("device_model_length")
    )


def _owner_model_counts(devices: DataFrame) -> DataFrame:
    # Collapsing devices to (owner, model) counts first means the join
    # shuffles one row per owner and model, however many devices an owner has.
    return devices.groupBy("user_id", "device_model").agg(F.count(F.lit(1)).alias("n"))


def models_by_location(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Devices per (owner city, model), by city and then count descending."""
    u = users.select("user_id", "location")
    return (
        _owner_model_counts(devices)
        .join(u, "user_id")
        .groupBy("location", "device_model")
        .agg(F.sum("n").cast("long").alias("device_count"))
        .orderBy(F.asc_nulls_last("location"), F.desc("device_count"), F.asc_nulls_last("device_model"))
    )


def top_model_per_city(devices: DataFrame, users: DataFrame) -> DataFrame:
    """The most common model or models (ties kept) in each owner city."""
    u = users.where(F.col("location").isNotNull()).select("user_id", "location")
    counts = (
        _owner_model_counts(devices.where(F.col("device_model").isNotNull()))
        .join(u, "user_id")
        .groupBy("location", "device_model")
        .agg(F.sum("n").cast("long").alias("device_count"))
    )
    best = counts.groupBy("location").agg(F.max("device_count").alias("device_count"))
    return counts.join(best, ["location", "device_count"]).select(
        "location", "device_model", "device_count"
    )


def users_by_command(users: DataFrame, commands: DataFrame, text: str = "what time is it") -> DataFrame:
    """Distinct (name, email) of users who spoke ``text`` exactly."""
    speakers = commands.where(F.col("command_text") == F.lit(text)).select("user_id")
    return (
        users.join(speakers, "user_id", "left_semi")
        .select("name", "email")
        .distinct()
    )


def device_lookup(devices: DataFrame, name: str = "Kitchen Speaker") -> DataFrame:
    """Devices whose name equals ``name`` exactly; null names never match."""
    return devices.where(F.col("device_name") == F.lit(name)).select(*DEVICE_COLUMNS)


# --- entries over a folder of tables -------------------------------------------------


def run_all_users(spark: SparkSession, root: str) -> DataFrame:
    return all_users(read_table(spark, root, "users"))


def run_user_contacts(spark: SparkSession, root: str) -> DataFrame:
    return user_contacts(read_table(spark, root, "users"))


def run_user_devices_view(spark: SparkSession, root: str) -> DataFrame:
    return user_devices(read_table(spark, root, "users"), read_table(spark, root, "devices"))


def run_user_device_info(spark: SparkSession, root: str) -> DataFrame:
    return user_device_info(read_table(spark, root, "users"), read_table(spark, root, "devices"))


def run_users_with_devices(spark: SparkSession, root: str) -> DataFrame:
    return users_with_devices(read_table(spark, root, "users"), read_table(spark, root, "devices"))


def run_skills_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return skills_by_rating(read_table(spark, root, "skills"))


def run_device_interactions(spark: SparkSession, root: str) -> DataFrame:
    return device_interactions(
        read_table(spark, root, "users"),
        read_table(spark, root, "devices"),
        read_table(spark, root, "interactions"),
    )


def run_distinct_user_commands(spark: SparkSession, root: str) -> DataFrame:
    return distinct_user_commands(
        read_table(spark, root, "users"),
        read_table(spark, root, "devices"),
        read_table(spark, root, "voice_commands"),
    )


def run_device_command_pairs(spark: SparkSession, root: str) -> DataFrame:
    return device_command_pairs(
        read_table(spark, root, "devices"), read_table(spark, root, "voice_commands")
    )


def run_devices_in_locations(spark: SparkSession, root: str) -> DataFrame:
    return devices_in_locations(read_table(spark, root, "devices"), read_table(spark, root, "users"))


def run_model_name_length(spark: SparkSession, root: str) -> DataFrame:
    return model_name_length(read_table(spark, root, "devices"))


def run_models_by_location(spark: SparkSession, root: str) -> DataFrame:
    return models_by_location(read_table(spark, root, "devices"), read_table(spark, root, "users"))


def run_top_model_per_city(spark: SparkSession, root: str) -> DataFrame:
    return top_model_per_city(read_table(spark, root, "devices"), read_table(spark, root, "users"))


def run_users_by_command(spark: SparkSession, root: str) -> DataFrame:
    return users_by_command(read_table(spark, root, "users"), read_table(spark, root, "voice_commands"))


def run_device_lookup(spark: SparkSession, root: str) -> DataFrame:
    return device_lookup(read_table(spark, root, "devices"))


# --- the same results in plain SQL, for checking ------------------------------------

ALL_USERS_SQL = """
SELECT user_id, name, email, registration_date, device_type, location FROM users
"""

USER_CONTACTS_SQL = """
SELECT name, email, device_type, location, registration_date FROM users
"""

USER_DEVICES_SQL = """
SELECT u.name, u.email, u.device_type, u.location, d.device_name, d.device_model
FROM users u JOIN devices d ON u.user_id = d.user_id
"""

USER_DEVICE_INFO_SQL = """
SELECT u.user_id, u.name AS user_name, u.email, u.device_type, u.location,
       u.registration_date, d.device_id, d.device_name, d.device_model,
       d.last_used, d.purchase_date
FROM users u JOIN devices d ON u.user_id = d.user_id
"""

USERS_WITH_DEVICES_SQL = """
SELECT u.user_id, u.name, u.email, u.registration_date, u.device_type, u.location,
       d.device_id, d.device_name, d.device_model, d.user_id AS device_user_id,
       d.last_used, d.purchase_date
FROM users u JOIN devices d ON u.user_id = d.user_id
"""

SKILLS_BY_RATING_SQL = """
SELECT skill_id, skill_name, skill_category, launch_count, user_rating, developer
FROM skills ORDER BY user_rating DESC NULLS FIRST, skill_id
"""

DEVICE_COMMAND_PAIRS_SQL = """
SELECT d.device_name, c.command_text
FROM devices d JOIN voice_commands c ON d.user_id = c.user_id
ORDER BY d.device_name NULLS LAST, c.command_text NULLS LAST
"""

DEVICES_IN_LOCATIONS_SQL = """
SELECT d.device_name, d.device_model, u.name, u.location
FROM devices d JOIN users u ON d.user_id = u.user_id
WHERE u.location IN ('Glenhaven', 'Roswick')
"""

MODEL_NAME_LENGTH_SQL = """
SELECT device_name, CAST(length(device_model) AS INTEGER) AS device_model_length FROM devices
"""

MODELS_BY_LOCATION_SQL = """
SELECT u.location, d.device_model, COUNT(*) AS device_count
FROM devices d JOIN users u ON d.user_id = u.user_id
GROUP BY u.location, d.device_model
ORDER BY u.location NULLS LAST, device_count DESC
"""

TOP_MODEL_PER_CITY_SQL = """
WITH c AS (
  SELECT u.location, d.device_model, COUNT(*) AS device_count
  FROM devices d JOIN users u ON d.user_id = u.user_id
  WHERE u.location IS NOT NULL AND d.device_model IS NOT NULL
  GROUP BY u.location, d.device_model
)
SELECT location, device_model, device_count FROM c
WHERE device_count = (SELECT max(device_count) FROM c c2 WHERE c2.location = c.location)
"""

USERS_BY_COMMAND_SQL = """
SELECT DISTINCT u.name, u.email
FROM users u JOIN voice_commands c ON u.user_id = c.user_id
WHERE c.command_text = 'what time is it'
"""

DEVICE_LOOKUP_SQL = """
SELECT device_id, device_name, device_model, user_id, last_used, purchase_date
FROM devices WHERE device_name = 'Kitchen Speaker'
"""
