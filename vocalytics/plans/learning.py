"""Models over the usage data, trained and applied with Spark ML.

Features are built with built-in expressions; training and scoring run
distributed, and every model is saved beside its output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalytics.functions.text import normalize_text, status_label, trim_lower
from vocalytics.operators.scan import dense_number
from vocalytics.plans.analytics import distinct_commands, distinct_interactions
from vocalytics.sources.tables import cut_lineage, new_folder, read_raw


#: Voice profiles are free text, so they are hashed to so many places.
PROFILE_PLACES = 32
FAILURE_COLUMNS = ("command_text", "command_ts", "response_time", "success_status", "voice_profile")


def failure_features(commands: DataFrame) -> DataFrame:
    """Model inputs of a command; the status itself is never a feature."""
    rt = F.col("response_time")
    log_rt = F.log1p(F.greatest(F.coalesce(rt, F.lit(0)), F.lit(0)).cast("double"))
    profile = F.pmod(F.xxhash64(F.coalesce(trim_lower("voice_profile"), F.lit("<none>"))), F.lit(PROFILE_PLACES))

    def at_profile(value: Column) -> Column:
        places = [F.when(profile == i, value).otherwise(0.0) for i in range(PROFILE_PLACES)]
        return array_to_vector(F.array(*places))

    return commands.select(
        "command_id",
        F.when(status_label("success_status") == "failure", 1.0)
        .when(status_label("success_status") == "success", 0.0)
        .alias("label"),
        log_rt.alias("log_rt"),
        F.pow(log_rt, 2).alias("log_rt_sq"),
        F.coalesce((rt <= 0).cast("double"), F.lit(0.0)).alias("rt_nonpositive"),
        rt.isNull().cast("double").alias("rt_missing"),
        F.coalesce(F.hour("command_ts"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("command_ts"), F.lit(0)).cast("double").alias("dow"),
        at_profile(F.lit(1.0)).alias("profile_vec"),
        # Slow responses fail more often on some profiles than others.
        at_profile(log_rt).alias("profile_rt"),
        F.split(F.coalesce(normalize_text("command_text"), F.lit("")), " ").alias("tokens"),
    )


def failure_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="text_vec", numFeatures=1 << 12),
            VectorAssembler(
                inputCols=[
                    "log_rt", "log_rt_sq", "rt_nonpositive", "rt_missing", "hour", "dow",
                    "profile_vec", "profile_rt", "text_vec",
                ],
                outputCol="features",
            ),
            LogisticRegression(maxIter=20, regParam=0.001, elasticNetParam=0.0),
        ]
    )


def train_failure_model(features: DataFrame, holdout_mod: int = 5) -> PipelineModel:
    """Fits on labeled commands whose id is not a multiple of ``holdout_mod``."""
    train = features.where(F.col("label").isNotNull() & (F.col("command_id") % holdout_mod != 0))
    return failure_pipeline().fit(train)


def score_failures(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Failure probability of every command."""
    return model.transform(features).select(
        "command_id", vector_to_array("probability")[1].cast("double").alias("failure_probability")
    )


def command_failure_model(commands: DataFrame, model_path: str) -> DataFrame:
    # Stored, as every step of the fit reads them.
    features = cut_lineage(failure_features(distinct_commands(commands, *FAILURE_COLUMNS)))
    train_failure_model(features).write().overwrite().save(model_path)
    return score_failures(PipelineModel.load(model_path), features)


def _index(df: DataFrame, column: str, out: str) -> DataFrame:
    """Dense 0-based integer ids for the distinct values of ``column``."""
    ids = df.select(column).distinct()
    return dense_number(ids, [column], out, 0, 1).select(
        column, F.col(out).cast("int").alias(out)
    )


def skill_recommendations(
    user_skills: DataFrame,
    skill_usage: DataFrame,
    interactions: DataFrame,
    skills: DataFrame,
    k: int = 10,
    rank: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Top ``k`` skills per user among those the user has not enabled.

    Implicit-feedback ALS learns from enabled skills (weight 1) and from
    every recorded use of a skill in the user's interactions. Users and
    skills get dense integer ids first, as ALS needs them.
    """
    enabled = user_skills.select("user_id", "skill_id").distinct()
    inter = distinct_interactions(interactions, "user_id", "skill_id")
    used_direct = inter.where(F.col("skill_id").isNotNull()).select("user_id", "skill_id")
    used_extra = skill_usage.select("skill_id", "interaction_id").distinct().join(
        inter.select("interaction_id", "user_id"), "interaction_id"
    ).select("user_id", "skill_id")
    known = skills.select("skill_id").distinct()
    events = (
        enabled.withColumn("w", F.lit(1.0))
        .unionByName(used_direct.unionByName(used_extra).withColumn("w", F.lit(1.0)))
        .join(known, "skill_id", "left_semi")
        .groupBy("user_id", "skill_id")
        .agg(F.sum("w").alias("strength"))
    )
    users_ix = _index(events, "user_id", "u")
    skills_ix = _index(known, "skill_id", "s")
    ratings = events.join(users_ix, "user_id").join(skills_ix, "skill_id")
    als = ALS(
        userCol="u", itemCol="s", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10,
        regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(ratings)
    # To keep k after removing enabled skills, a user needs that many more
    # candidates. Users are asked for in groups whose counts lie within a
    # factor of four, so nobody gets many more than needed.
    per_user = users_ix.join(enabled.groupBy("user_id").agg(F.count(F.lit(1)).alias("e")), "user_id", "left")
    more = F.pow(4, F.ceil(F.log(4.0, F.greatest(F.coalesce("e", F.lit(0)), F.lit(1))))).cast("int")
    groups = cut_lineage(per_user.select("u", more.alias("more")))
    n_skills = skills_ix.count()
    recs = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(groups.where(F.col("more") == n).select("u"), min(n_skills, k + n))
        for n in sorted(r["more"] for r in groups.select("more").distinct().collect()) or [1]
    ])
    flat = recs.select("u", F.posexplode("recommendations").alias("pos", "r")).select(
        "u", "pos", F.col("r.s").alias("s"), F.col("r.rating").alias("score")
    )
    flat = flat.join(users_ix, "u").join(skills_ix, "s").join(enabled, ["user_id", "skill_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pos")
    return flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", "skill_id", F.col("score").cast("double").alias("score"), F.col("rank").cast("int")
    )


def engagement_features(
    users: DataFrame, commands: DataFrame, interactions: DataFrame, devices: DataFrame
) -> DataFrame:
    c = distinct_commands(commands, "user_id", "response_time", "success_status", "command_ts").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("commands"),
        F.avg(F.when(F.col("response_time") > 0, F.col("response_time"))).alias("avg_rt"),
        F.avg((status_label("success_status") == "failure").cast("double")).alias("failure_rate"),
        F.countDistinct(F.to_date("command_ts")).alias("active_days"),
    )
    i = distinct_interactions(interactions, "user_id", "duration", "skill_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.sum(F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))).alias("duration"),
        F.countDistinct("skill_id").alias("skills_used"),
    )
    d = devices.groupBy("user_id").agg(F.count(F.lit(1)).alias("devices"))
    f = users.select("user_id").join(c, "user_id", "left").join(i, "user_id", "left").join(d, "user_id", "left")
    logs = ["commands", "active_days", "interactions", "duration", "skills_used", "devices"]
    return f.select(
        "user_id",
        *[F.log1p(F.coalesce(F.col(x), F.lit(0)).cast("double")).alias(x) for x in logs],
        F.coalesce("avg_rt", F.lit(0.0)).alias("avg_rt"),
        F.coalesce("failure_rate", F.lit(0.0)).alias("failure_rate"),
    )


SEGMENT_FEATURES = ["commands", "active_days", "interactions", "duration", "skills_used", "devices", "avg_rt", "failure_rate"]


def user_segments(
    users: DataFrame, commands: DataFrame, interactions: DataFrame, devices: DataFrame,
    model_path: str, k: int = 5, seed: int = 11,
) -> DataFrame:
    """Behavioural segment of every account, from scaled engagement
    features clustered with k-means."""
    feats = engagement_features(users, commands, interactions, devices)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(feats)
    model.write().overwrite().save(model_path)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def run_command_failure_model(spark: SparkSession, root: str) -> DataFrame:
    return command_failure_model(read_raw(spark, root, "voice_commands"), new_folder(spark, "failure_model"))


def run_skill_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return skill_recommendations(
        read_raw(spark, root, "user_skills"), read_raw(spark, root, "skill_usage"),
        read_raw(spark, root, "interactions"), read_raw(spark, root, "skills"),
    )


def run_user_segments(spark: SparkSession, root: str) -> DataFrame:
    return user_segments(
        read_raw(spark, root, "users"), read_raw(spark, root, "voice_commands"),
        read_raw(spark, root, "interactions"), read_raw(spark, root, "devices"),
        new_folder(spark, "user_segments"),
    )
