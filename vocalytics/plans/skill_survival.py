"""How long users keep a skill, with those who still have it counted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalytics.functions.times import wall_clock_micros
from vocalytics.schema import SKILL_EVENTS
from vocalytics.sources.tables import new_folder, read_raw, write_table

DAY_MICROS = 86_400_000_000


def skill_periods(events: DataFrame) -> DataFrame:
    """Whole days from each time a user enabled a skill that was off until it was
    disabled, or until the latest event of all if it never was (``ended`` false)."""
    events = events.select("event_id", "user_id", "skill_id", "action", wall_clock_micros("event_at").alias("at")).distinct()
    events = write_table(events, new_folder(events.sparkSession, "skill_events"))
    latest = events.agg(F.max("at")).first()[0]
    own = Window.partitionBy("user_id", "skill_id").orderBy("at", "event_id")
    # The event before tells whether the skill is on. Only switches count.
    switches = events.withColumn("before", F.lag("action", 1, "disabled").over(own)).where("action != before")
    periods = switches.withColumn("end", F.lead("at").over(own)).where("action = 'enabled'")
    days = F.floor((F.coalesce("end", F.lit(latest)) - F.col("at")) / F.lit(DAY_MICROS))
    return periods.select("skill_id", days.alias("length"), F.col("end").isNotNull().alias("ended"))


def skill_survival(events: DataFrame, days: tuple[int, ...] = (30, 90, 180, 365)) -> DataFrame:
    """Share of periods in which a skill was kept for at least so many days.

    This is the Kaplan-Meier estimate: for every length at which periods ended, the
    share of those as long that went on. It is null where no period is as long as
    ``days`` and some had not ended before.
    """
    lengths = skill_periods(events).groupBy("skill_id", "length").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended")
    )
    longer = Window.partitionBy("skill_id").orderBy(F.desc("length"))
    lengths = lengths.withColumn("at_risk", F.sum("n").over(longer)).withColumn("days", F.explode(F.array(*map(F.lit, days))))
    went_on = F.when(F.col("length") < F.col("days"), 1 - F.col("ended") / F.col("at_risk")).otherwise(1.0)
    found = lengths.groupBy("skill_id", "days").agg(
        F.sum("n").alias("periods"), F.product(went_on).alias("share"), F.max("length").alias("longest")
    )
    unknown = (F.col("longest") < F.col("days")) & (F.col("share") > 0)
    return found.select("skill_id", "days", "periods", F.when(~unknown, F.col("share")).alias("kept_share"))


def run_skill_survival(spark: SparkSession, root: str) -> DataFrame:
    return skill_survival(read_raw(spark, root, SKILL_EVENTS))


# --- the same result in plain SQL, for checking -------------------------------------

SKILL_SURVIVAL_SQL = """
WITH e AS (SELECT DISTINCT * FROM skill_events),
s AS (SELECT *, lag(action, 1, 'disabled') OVER (PARTITION BY user_id, skill_id ORDER BY event_at, event_id) AS before FROM e),
p AS (
  SELECT *, lead(event_at) OVER (PARTITION BY user_id, skill_id ORDER BY event_at, event_id) AS ended_at
  FROM s WHERE action != before
),
l AS (
  SELECT skill_id, ended_at IS NOT NULL AS ended,
         epoch_us(coalesce(ended_at, (SELECT max(event_at) FROM e)) - event_at) // 86400000000 AS length
  FROM p WHERE action = 'enabled'
),
r AS (
  SELECT skill_id, length, count(*) AS n, count(*) FILTER (WHERE ended) AS ended,
         sum(count(*)) OVER (PARTITION BY skill_id ORDER BY length DESC) AS at_risk
  FROM l GROUP BY skill_id, length
),
k AS (
  SELECT skill_id, days, sum(n) AS periods, max(length) AS longest,
         product(CASE WHEN length < days THEN 1 - ended / at_risk ELSE 1 END) AS share
  FROM r, (SELECT unnest([30, 90, 180, 365]) AS days) GROUP BY skill_id, days
)
SELECT skill_id, days, CAST(periods AS BIGINT) AS periods, CASE WHEN longest >= days OR share <= 0 THEN share END AS kept_share FROM k
"""
