"""Usage analytics over commands, devices, interactions and skills.

Raw feeds repeat rows; every job states how it counts them (usually one
row per id, from the distinct rows of the columns it needs) and aggregates each table
by its key before joining, so joins shuffle one row per key rather than
every event of a busy user or skill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalytics.functions.text import collapse_ws, is_failure, is_success, normalize_text, ntz_literal, trim_lower
from vocalytics.operators.scan import DEFAULT_ROWS_PER_BUCKET, prefix_max, range_buckets
from vocalytics.sources.tables import cut_lineage, read_raw


def distinct_commands(commands: DataFrame, *columns: str) -> DataFrame:
    """One row per command, with its id and ``columns``. The copies of a command
    are identical, so plain distinct rows do, which need no sort."""
    return commands.select("command_id", *columns).distinct()


def distinct_interactions(interactions: DataFrame, *columns: str) -> DataFrame:
    """As ``distinct_commands``, for interactions."""
    return interactions.select("interaction_id", *columns).distinct()


def rank_by_count(counts: DataFrame, count_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger count) is at most
    ``k``, ties at the boundary kept, with the rank.

    The k-th largest count comes from a distributed top-k; ranks come from
    a histogram of the selected counts, which has at most ``k`` rows.
    """
    top = counts.select(count_col).orderBy(F.desc(count_col)).limit(k)
    threshold = top.agg(F.min(count_col).alias("_t"))
    chosen = counts.crossJoin(F.broadcast(threshold)).where(F.col(count_col) >= F.col("_t")).drop("_t")
    hist = chosen.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return chosen.join(F.broadcast(ranks), count_col)


def popular_commands(commands: DataFrame, k: int = 100) -> DataFrame:
    """Most used normalized command texts, with distinct speakers."""
    c = distinct_commands(commands, "command_text", "user_id").where(F.col("command_text").isNotNull())
    counts = c.groupBy(normalize_text("command_text").alias("command_text_norm")).agg(
        F.count(F.lit(1)).alias("commands"), F.countDistinct("user_id").alias("speakers")
    )
    return rank_by_count(counts, "commands", k).select("command_text_norm", "commands", "speakers", "rank")


def popular_commands_by_device_model(
    device_commands: DataFrame, devices: DataFrame, commands: DataFrame
) -> DataFrame:
    """Command usage per device model through the device-command link."""
    links = device_commands.distinct()
    d = devices.select("device_id", "device_model").dropDuplicates(["device_id"])
    c = distinct_commands(commands, "command_text").where(F.col("command_text").isNotNull()).select(
        "command_id", normalize_text("command_text").alias("command_text_norm")
    )
    return (
        links.join(d, "device_id")
        .join(c, "command_id")
        .groupBy("device_model", "command_text_norm")
        .agg(
            F.coalesce(F.sum("usage_count"), F.lit(0)).cast("long").alias("usage_total"),
            F.countDistinct("device_id").alias("devices"),
        )
    )


def command_success_rate(commands: DataFrame) -> DataFrame:
    """Monthly success and failure rates per voice profile."""
    c = distinct_commands(commands, "command_ts", "voice_profile", "success_status").where(F.col("command_ts").isNotNull())
    return (
        c.groupBy(F.date_format("command_ts", "yyyy-MM").alias("month"), "voice_profile")
        .agg(
            F.count(F.lit(1)).alias("commands"),
            F.count(F.when(is_success("success_status"), 1)).alias("successes"),
            F.count(F.when(is_failure("success_status"), 1)).alias("failures"),
        )
        .withColumn("success_rate", F.col("successes") / F.col("commands"))
    )


def daily_active_users(commands: DataFrame) -> DataFrame:
    """Distinct speakers and commands per calendar day."""
    c = distinct_commands(commands, "command_ts", "user_id").where(F.col("command_ts").isNotNull())
    return c.groupBy(F.to_date("command_ts").alias("activity_date")).agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("commands")
    )


def user_engagement_summary(
    users: DataFrame,
    devices: DataFrame,
    commands: DataFrame,
    interactions: DataFrame,
    user_skills: DataFrame,
) -> DataFrame:
    """One profile row per account; each source is aggregated per user first."""
    dev = devices.groupBy("user_id").agg(F.count(F.lit(1)).alias("devices"))
    cmd = distinct_commands(commands, "user_id", "command_ts").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.min("command_ts").alias("first_command_ts"),
        F.max("command_ts").alias("last_command_ts"),
    )
    inter = distinct_interactions(interactions, "user_id", "duration").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.sum("duration").alias("total_duration")
    )
    sk = user_skills.groupBy("user_id").agg(F.countDistinct("skill_id").alias("skills_enabled"))
    u = users.select("user_id")
    out = u.join(dev, "user_id", "left").join(cmd, "user_id", "left").join(inter, "user_id", "left").join(
        sk, "user_id", "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "user_id",
        F.coalesce("devices", zero).alias("devices"),
        F.coalesce("commands", zero).alias("commands"),
        F.coalesce("interactions", zero).alias("interactions"),
        F.coalesce("total_duration", zero).cast("long").alias("total_duration"),
        "first_command_ts",
        "last_command_ts",
        F.coalesce("skills_enabled", zero).alias("skills_enabled"),
    )


def skill_usage_summary(
    skills: DataFrame, interactions: DataFrame, user_skills: DataFrame, skill_usage: DataFrame
) -> DataFrame:
    """Per skill: interactions, time spent, users enabling it, usage frequency."""
    inter = distinct_interactions(interactions, "skill_id", "duration").where("skill_id is not null").groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.sum("duration").alias("total_duration")
    )
    en = user_skills.groupBy("skill_id").agg(F.countDistinct("user_id").alias("users_enabled"))
    use = skill_usage.distinct().groupBy("skill_id").agg(F.sum("usage_frequency").alias("usage_frequency_total"))
    zero = F.lit(0).cast("long")
    out = skills.select("skill_id").join(inter, "skill_id", "left").join(en, "skill_id", "left").join(
        use, "skill_id", "left"
    )
    return out.select(
        "skill_id",
        F.coalesce("interactions", zero).alias("interactions"),
        F.coalesce("total_duration", zero).cast("long").alias("total_duration"),
        F.coalesce("users_enabled", zero).alias("users_enabled"),
        F.coalesce("usage_frequency_total", zero).cast("long").alias("usage_frequency_total"),
    )


def skill_rank_in_category(skills: DataFrame) -> DataFrame:
    """Rating rank within the normalized category (ties share a rank).

    Ranks come from a (category, rating) histogram, so a large category is
    never sorted in one task.
    """
    s = skills.where(F.col("skill_category").isNotNull() & F.col("user_rating").isNotNull()).withColumn(
        "skill_category_norm", trim_lower("skill_category")
    )
    hist = s.groupBy("skill_category_norm", "user_rating").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("skill_category_norm").orderBy(F.desc("user_rating")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        "skill_category_norm", "user_rating", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rating_rank")
    )
    return s.join(ranks, ["skill_category_norm", "user_rating"]).select(
        "skill_category_norm", "skill_id", "skill_name", "user_rating", "rating_rank"
    )


def skill_cooccurrence(user_skills: DataFrame, min_users: int = 2) -> DataFrame:
    """Pairs of different skills enabled by at least ``min_users`` users.

    Pairs are counted from distinct (user, skill) rows; the self-join's
    output per user is bounded by the skills that user enabled, and each
    pair count is combined map-side before the shuffle.
    """
    us = user_skills.select("user_id", "skill_id").distinct()
    a = us.select("user_id", F.col("skill_id").alias("skill_a"))
    b = us.select("user_id", F.col("skill_id").alias("skill_b"))
    return (
        a.join(b, "user_id")
        .where(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("users_both"))
        .where(F.col("users_both") >= min_users)
    )


def retention_cohorts(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Share of each registration-month cohort active N months later."""
    u = users.where(F.col("registration_date").isNotNull()).select(
        "user_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    sizes = u.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = commands.where(F.col("command_ts").isNotNull()).select(
        "user_id", F.trunc(F.to_date("command_ts"), "month").alias("active_month")
    ).distinct()
    months = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    ).cast("int")
    act = active.join(u, "user_id").withColumn("months_since", months).where("months_since >= 0")
    agg = act.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    return agg.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def interaction_duration_by_category(interactions: DataFrame, skills: DataFrame) -> DataFrame:
    """Interaction counts and durations per normalized skill category."""
    i = distinct_interactions(interactions, "skill_id", "duration")
    s = skills.select("skill_id", trim_lower("skill_category").alias("skill_category_norm")).dropDuplicates(
        ["skill_id"]
    )
    return i.join(s, "skill_id", "left").groupBy("skill_category_norm").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.avg(F.when(F.col("duration") >= 0, F.col("duration"))).alias("avg_duration"),
        F.max("duration").alias("max_duration"),
    )


def device_interaction_time(devices: DataFrame, device_commands: DataFrame, interactions: DataFrame) -> DataFrame:
    """Time spent per device through its linked commands' interactions."""
    links = device_commands.select("device_id", "command_id").distinct()
    linked = links.groupBy("device_id").agg(F.count(F.lit(1)).alias("linked_commands"))
    i = distinct_interactions(interactions, "command_id", "duration")
    per = links.join(i, "command_id").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.sum("duration").alias("total_duration")
    )
    zero = F.lit(0).cast("long")
    return devices.select("device_id", "device_model").join(linked, "device_id", "left").join(
        per, "device_id", "left"
    ).select(
        "device_id",
        "device_model",
        F.coalesce("linked_commands", zero).alias("linked_commands"),
        F.coalesce("interactions", zero).alias("interactions"),
        F.coalesce("total_duration", zero).cast("long").alias("total_duration"),
    )


def stale_devices(devices: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), idle_days: int = 90) -> DataFrame:
    """Devices never used, or idle since before ``as_of - idle_days``."""
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=idle_days), dt.time())
    stale = F.col("last_used").isNull() | (F.col("last_used") < ntz_literal(cutoff))
    return devices.where(stale).select(
        "device_id",
        "user_id",
        "last_used",
        F.datediff(F.lit(as_of), F.to_date("last_used")).cast("int").alias("days_idle"),
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts sharing an email once case and surrounding space are ignored."""
    u = users.select("user_id", trim_lower("email").alias("email_norm")).where(F.col("email_norm").isNotNull())
    groups = u.groupBy("email_norm").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return u.join(groups, "email_norm").select("email_norm", "user_id", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    Label propagation with pointer jumping over an undirected edge list
    (columns ``src``, ``dst``); every round is checkpointed and the loop
    ends when no label changes (labels only decrease, so it terminates).
    """
    e = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = cut_lineage(e.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(
        e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).withColumnRenamed("src", "node")
    )
    while True:
        # Each node takes the smallest label among itself and its neighbours ...
        nb = e.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nb_label")
        )
        step = labels.join(nb.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nb_label", "label")).alias("label")
        )
        # ... then jumps to its label's label, halving chain lengths.
        jump = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        jump = cut_lineage(jump)
        changed = jump.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jump
        if not changed:
            return labels


def account_clusters(users: DataFrame) -> DataFrame:
    """Accounts that probably belong to one person: linked by normalized
    email, or by normalized name and city together, transitively.

    Each group is linked as a star to its smallest id, never as all pairs.
    """
    u = users.select(
        "user_id",
        trim_lower("email").alias("e"),
        F.lower(collapse_ws("name")).alias("n"),
        F.lower(collapse_ws("location")).alias("l"),
    )
    by_email = u.where(F.col("e").isNotNull()).select("user_id", F.struct(F.lit("e").alias("kind"), F.col("e").alias("value")).alias("g"))
    by_name = u.where(F.col("n").isNotNull() & F.col("l").isNotNull()).select(
        "user_id", F.struct(F.lit("n").alias("kind"), F.concat_ws("\u0000", "n", "l").alias("value")).alias("g")
    )
    members = by_email.unionByName(by_name, allowMissingColumns=False)
    hub = members.groupBy("g").agg(F.min("user_id").alias("hub"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    edges = members.join(hub, "g").select(F.col("user_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where("cluster_size >= 2").select(
        F.col("node").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def cross_user_links(
    interactions: DataFrame, commands: DataFrame, device_commands: DataFrame, devices: DataFrame
) -> DataFrame:
    """Link rows whose two parents belong to different users."""
    speaker = distinct_commands(commands, "user_id").withColumnRenamed("user_id", "user_b")
    inter = interactions.select("interaction_id", "command_id", F.col("user_id").alias("user_a")).distinct()
    a = inter.join(speaker, "command_id").where(F.col("user_a") != F.col("user_b")).select(
        F.lit("interaction").alias("kind"), F.col("interaction_id").alias("id1"), F.col("command_id").alias("id2"),
        "user_a", "user_b",
    )
    owner = devices.select("device_id", F.col("user_id").alias("user_a")).dropDuplicates(["device_id"])
    links = device_commands.select("device_id", "command_id").distinct()
    b = links.join(owner, "device_id").join(speaker, "command_id").where(
        F.col("user_a") != F.col("user_b")
    ).select(
        F.lit("device_command").alias("kind"), F.col("device_id").alias("id1"), F.col("command_id").alias("id2"),
        "user_a", "user_b",
    )
    return a.unionByName(b).distinct()


def command_sequences(commands: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Counts of one normalized command followed by another from the same
    speaker, in time order (ties by command id).

    The previous command comes from a bucketed scan over time, so a
    speaker issuing a tenth of all commands is spread over many tasks.
    """
    c = distinct_commands(commands, "user_id", "command_ts", "command_text")
    c = c.where(F.col("command_ts").isNotNull() & F.col("command_text").isNotNull())
    c = cut_lineage(c.select("user_id", "command_id", "command_ts", normalize_text("command_text").alias("t")))
    order = ["command_ts", "command_id"]
    c = range_buckets(c, order, rows_per_bucket)
    c = prefix_max(
        c,
        ["user_id"],
        order,
        {"_prev": F.struct("command_ts", "command_id", "t")},
        inclusive=False,
    )
    return c.where(F.col("_prev").isNotNull()).groupBy(
        F.col("_prev.t").alias("from_command"), F.col("t").alias("to_command")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def command_latency_by_model(
    device_commands: DataFrame, devices: DataFrame, commands: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Response time and failure share of the commands used on each device
    model, through the device-command link, to judge hardware.

    A command counts once per model however many devices of that model
    it is linked to; quantiles are approximate (rank error about
    1/accuracy) and are values present in the group.
    """
    links = device_commands.select("device_id", "command_id").distinct()
    d = devices.select("device_id", "device_model").dropDuplicates(["device_id"])
    c = distinct_commands(commands, "response_time", "success_status")
    per_model = links.join(d, "device_id").join(c, "command_id").select(
        "device_model", "command_id", "response_time", "success_status"
    ).dropDuplicates(["device_model", "command_id"])
    q = F.percentile_approx("response_time", [0.5, 0.9], accuracy)
    return per_model.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("commands"),
        q.alias("_q"),
        F.avg(is_failure("success_status").cast("double")).alias("failure_rate"),
    ).select(
        "device_model",
        "commands",
        F.col("_q")[0].cast("int").alias("p50_response_time"),
        F.col("_q")[1].cast("int").alias("p90_response_time"),
        "failure_rate",
    )


# --- entries ---------------------------------------------------------------------------


def _r(spark, root, *names):
    return [read_raw(spark, root, n) for n in names]


def run_popular_commands(spark: SparkSession, root: str) -> DataFrame:
    return popular_commands(*_r(spark, root, "voice_commands"))


def run_popular_commands_by_device_model(spark: SparkSession, root: str) -> DataFrame:
    return popular_commands_by_device_model(*_r(spark, root, "device_commands", "devices", "voice_commands"))


def run_command_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return command_success_rate(*_r(spark, root, "voice_commands"))


def run_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(*_r(spark, root, "voice_commands"))


def run_user_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_engagement_summary(
        *_r(spark, root, "users", "devices", "voice_commands", "interactions", "user_skills")
    )


def run_skill_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return skill_usage_summary(*_r(spark, root, "skills", "interactions", "user_skills", "skill_usage"))


def run_skill_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return skill_rank_in_category(*_r(spark, root, "skills"))


def run_skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return skill_cooccurrence(*_r(spark, root, "user_skills"))


def run_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(*_r(spark, root, "users", "voice_commands"))


def run_interaction_duration_by_category(spark: SparkSession, root: str) -> DataFrame:
    return interaction_duration_by_category(*_r(spark, root, "interactions", "skills"))


def run_device_interaction_time(spark: SparkSession, root: str) -> DataFrame:
    return device_interaction_time(*_r(spark, root, "devices", "device_commands", "interactions"))


def run_stale_devices(spark: SparkSession, root: str) -> DataFrame:
    return stale_devices(*_r(spark, root, "devices"))


def run_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_accounts(*_r(spark, root, "users"))


def run_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    return account_clusters(*_r(spark, root, "users"))


def run_cross_user_links(spark: SparkSession, root: str) -> DataFrame:
    return cross_user_links(*_r(spark, root, "interactions", "voice_commands", "device_commands", "devices"))


def run_command_latency_by_model(spark: SparkSession, root: str) -> DataFrame:
    return command_latency_by_model(*_r(spark, root, "device_commands", "devices", "voice_commands"))


def run_command_sequences(spark: SparkSession, root: str) -> DataFrame:
    return command_sequences(*_r(spark, root, "voice_commands"))


# --- the same results in plain SQL, for checking ------------------------------------

_NORM = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"
_TRIM_LOWER = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_CMDS = "(SELECT DISTINCT ON (command_id) * FROM voice_commands)"
_INTER = "(SELECT DISTINCT ON (interaction_id) * FROM interactions)"

POPULAR_COMMANDS_SQL = f"""
WITH g AS (
  SELECT {_NORM.format(c='command_text')} AS command_text_norm, COUNT(*) AS commands,
         COUNT(DISTINCT user_id) AS speakers
  FROM {_CMDS} WHERE command_text IS NOT NULL GROUP BY 1
)
SELECT command_text_norm, commands, speakers, CAST(r AS INTEGER) AS rank
FROM (SELECT *, RANK() OVER (ORDER BY commands DESC) AS r FROM g) WHERE r <= 100
"""

POPULAR_COMMANDS_BY_DEVICE_MODEL_SQL = f"""
SELECT d.device_model, {_NORM.format(c='c.command_text')} AS command_text_norm,
       COALESCE(SUM(l.usage_count), 0) AS usage_total, COUNT(DISTINCT l.device_id) AS devices
FROM (SELECT DISTINCT * FROM device_commands) l
JOIN devices d ON l.device_id = d.device_id
JOIN {_CMDS} c ON l.command_id = c.command_id
WHERE c.command_text IS NOT NULL
GROUP BY 1, 2
"""

COMMAND_SUCCESS_RATE_SQL = f"""
SELECT strftime(command_ts, '%Y-%m') AS month, voice_profile, COUNT(*) AS commands,
       COUNT(*) FILTER (WHERE {_TRIM_LOWER.format(c='success_status')} = 'success') AS successes,
       COUNT(*) FILTER (WHERE {_TRIM_LOWER.format(c='success_status')} = 'failure') AS failures,
       COUNT(*) FILTER (WHERE {_TRIM_LOWER.format(c='success_status')} = 'success') / COUNT(*) AS success_rate
FROM {_CMDS} WHERE command_ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(command_ts AS DATE) AS activity_date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS commands
FROM {_CMDS} WHERE command_ts IS NOT NULL GROUP BY 1
"""

USER_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT u.user_id,
  (SELECT COUNT(*) FROM devices d WHERE d.user_id = u.user_id) AS devices,
  (SELECT COUNT(*) FROM {_CMDS} c WHERE c.user_id = u.user_id) AS commands,
  (SELECT COUNT(*) FROM {_INTER} i WHERE i.user_id = u.user_id) AS interactions,
  (SELECT COALESCE(SUM(duration), 0) FROM {_INTER} i WHERE i.user_id = u.user_id) AS total_duration,
  (SELECT MIN(command_ts) FROM voice_commands c WHERE c.user_id = u.user_id) AS first_command_ts,
  (SELECT MAX(command_ts) FROM voice_commands c WHERE c.user_id = u.user_id) AS last_command_ts,
  (SELECT COUNT(DISTINCT skill_id) FROM user_skills s WHERE s.user_id = u.user_id) AS skills_enabled
FROM users u
"""

SKILL_USAGE_SUMMARY_SQL = f"""
SELECT s.skill_id,
  (SELECT COUNT(*) FROM {_INTER} i WHERE i.skill_id = s.skill_id) AS interactions,
  (SELECT COALESCE(SUM(duration), 0) FROM {_INTER} i WHERE i.skill_id = s.skill_id) AS total_duration,
  (SELECT COUNT(DISTINCT user_id) FROM user_skills us WHERE us.skill_id = s.skill_id) AS users_enabled,
  (SELECT COALESCE(SUM(usage_frequency), 0) FROM (SELECT DISTINCT * FROM skill_usage) su
     WHERE su.skill_id = s.skill_id) AS usage_frequency_total
FROM skills s
"""

SKILL_RANK_IN_CATEGORY_SQL = f"""
SELECT skill_category_norm, skill_id, skill_name, user_rating,
       CAST(RANK() OVER (PARTITION BY skill_category_norm ORDER BY user_rating DESC) AS INTEGER) AS rating_rank
FROM (SELECT *, {_TRIM_LOWER.format(c='skill_category')} AS skill_category_norm FROM skills
      WHERE skill_category IS NOT NULL AND user_rating IS NOT NULL)
"""

SKILL_COOCCURRENCE_SQL = """
WITH us AS (SELECT DISTINCT user_id, skill_id FROM user_skills)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, COUNT(*) AS users_both
FROM us a JOIN us b ON a.user_id = b.user_id AND a.skill_id < b.skill_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

RETENTION_COHORTS_SQL = """
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
  FROM users WHERE registration_date IS NOT NULL
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM u GROUP BY 1),
act AS (
  SELECT DISTINCT c.user_id, u.cohort_month, CAST(date_trunc('month', c.command_ts) AS DATE) AS m
  FROM voice_commands c JOIN u ON c.user_id = u.user_id WHERE c.command_ts IS NOT NULL
),
g AS (
  SELECT cohort_month,
         CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER) AS months_since,
         COUNT(*) AS active_users
  FROM act GROUP BY 1, 2
)
SELECT g.cohort_month, months_since, cohort_users, active_users, active_users / cohort_users AS retention
FROM g JOIN sizes USING (cohort_month) WHERE months_since >= 0
"""

INTERACTION_DURATION_BY_CATEGORY_SQL = f"""
SELECT {_TRIM_LOWER.format(c='s.skill_category')} AS skill_category_norm, COUNT(*) AS interactions,
       AVG(CASE WHEN i.duration >= 0 THEN i.duration END) AS avg_duration, MAX(i.duration) AS max_duration
FROM {_INTER} i LEFT JOIN skills s ON i.skill_id = s.skill_id
GROUP BY 1
"""

DEVICE_INTERACTION_TIME_SQL = f"""
WITH l AS (SELECT DISTINCT device_id, command_id FROM device_commands)
SELECT d.device_id, d.device_model,
  (SELECT COUNT(*) FROM l WHERE l.device_id = d.device_id) AS linked_commands,
  (SELECT COUNT(*) FROM l JOIN {_INTER} i ON l.command_id = i.command_id WHERE l.device_id = d.device_id) AS interactions,
  (SELECT COALESCE(SUM(i.duration), 0) FROM l JOIN {_INTER} i ON l.command_id = i.command_id
     WHERE l.device_id = d.device_id) AS total_duration
FROM devices d
"""

STALE_DEVICES_SQL = """
SELECT device_id, user_id, last_used,
       CAST(DATE '2026-01-01' - CAST(last_used AS DATE) AS INTEGER) AS days_idle
FROM devices
WHERE last_used IS NULL OR last_used < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
"""

DUPLICATE_ACCOUNTS_SQL = f"""
WITH u AS (SELECT user_id, {_TRIM_LOWER.format(c='email')} AS email_norm FROM users WHERE email IS NOT NULL)
SELECT email_norm, user_id, COUNT(*) OVER (PARTITION BY email_norm) AS group_size FROM u
QUALIFY group_size > 1
"""

CROSS_USER_LINKS_SQL = f"""
WITH c AS (SELECT command_id, user_id FROM {_CMDS})
SELECT DISTINCT 'interaction' AS kind, i.interaction_id AS id1, i.command_id AS id2, i.user_id AS user_a, c.user_id AS user_b
FROM interactions i JOIN c ON i.command_id = c.command_id WHERE i.user_id <> c.user_id
UNION
SELECT DISTINCT 'device_command', l.device_id, l.command_id, d.user_id, c.user_id
FROM device_commands l JOIN devices d ON l.device_id = d.device_id JOIN c ON l.command_id = c.command_id
WHERE d.user_id <> c.user_id
"""

COMMAND_SEQUENCES_SQL = f"""
WITH c AS (
  SELECT user_id, command_id, command_ts, {_NORM.format(c='command_text')} AS t
  FROM {_CMDS} WHERE command_ts IS NOT NULL AND command_text IS NOT NULL
),
p AS (SELECT t, LAG(t) OVER (PARTITION BY user_id ORDER BY command_ts, command_id) AS prev FROM c)
SELECT prev AS from_command, t AS to_command, COUNT(*) AS transitions FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""

CHECKED = (
    "account_clusters",
    "popular_commands",
    "popular_commands_by_device_model",
    "command_success_rate",
    "daily_active_users",
    "user_engagement_summary",
    "skill_usage_summary",
    "skill_rank_in_category",
    "skill_cooccurrence",
    "retention_cohorts",
    "interaction_duration_by_category",
    "device_interaction_time",
    "stale_devices",
    "duplicate_accounts",
    "cross_user_links",
    "command_sequences",
)

ACCOUNT_CLUSTERS_SQL = f"""
WITH RECURSIVE
m AS (
  SELECT user_id, 'e' || {_TRIM_LOWER.format(c='email')} AS g FROM users WHERE email IS NOT NULL
  UNION ALL
  SELECT user_id, 'n' || {_NORM.format(c='name')} || chr(0) || {_NORM.format(c='location')}
  FROM users WHERE name IS NOT NULL AND location IS NOT NULL
),
hub AS (SELECT g, min(user_id) AS h FROM m GROUP BY g HAVING COUNT(*) > 1),
e AS (
  SELECT m.user_id AS src, hub.h AS dst FROM m JOIN hub USING (g)
  UNION SELECT hub.h, m.user_id FROM m JOIN hub USING (g)
),
reach(node, other) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, r.other FROM reach r JOIN e ON r.node = e.src
),
c AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS user_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
QUALIFY cluster_size >= 2
"""
