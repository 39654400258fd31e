"""Requests that people word alike: similar texts, and texts with one variable word."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import normalize_text
from vocalytics.sources.tables import new_folder, read_raw, write_table


def _word_sets(texts: DataFrame) -> DataFrame:
    """The distinct words of each text, rarest first, with their number and ``marks``.

    Every word flips one of 256 bits, so two texts differ in as many marks as words at most.
    """
    words = texts.select("id", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.transform(F.sort_array(F.collect_list(F.struct("uses", "word"))), lambda x: x["word"]).alias("words")
    bit, part = F.expr("shiftleft(1L, CAST(xxhash64(word) & 63 AS INT))"), F.expr("shiftright(xxhash64(word), 6) & 3")
    marks = [F.bit_xor(F.when(part == k, bit).otherwise(F.lit(0))).alias(f"marks{k}") for k in range(4)]
    return words.join(uses, "word").groupBy("id").agg(rarest, *marks).withColumn("size", F.size("words"))


def _close_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Ids of the pairs of sets that can be similar enough, each once, the smaller set first.

    Similar sets share one of their rarest words: all but so many as they must have in
    common, and one. Where they first do, enough words must follow in both. Only
    numbers are compared here, as texts of everyday words meet very often.
    """
    t, slack = min_similarity, F.lit(1e-9)  # Rounding must not cost a word.

    def rare(needed: float) -> DataFrame:
        n = (F.col("size") - F.ceil(F.col("size") * F.lit(needed) - slack) + 1).cast("int")
        marks = [f"marks{k}" for k in range(4)]
        # Few bytes make many pairs, so the tasks are not merged by size.
        tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return sets.select("id", "size", *marks, F.posexplode(F.slice("words", F.lit(1), n)).alias("at", "word")).repartition(tasks, "word")

    a, b = rare(2 * t / (1 + t)).alias("a"), rare(t).alias("b")
    both = F.col("a.size") + F.col("b.size")
    smaller = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id")))
    apart = reduce(add, (F.bit_count(F.col(f"a.marks{k}").bitwiseXOR(F.col(f"b.marks{k}"))) for k in range(4)))
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    near = (F.col("a.word") == F.col("b.word")) & smaller & (apart <= both * F.lit((1 - t) / (1 + t)) + slack)
    near &= left >= both * F.lit(t / (1 + t)) - slack
    return a.join(b, near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar_commands(commands: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Pairs of different normalized texts that share most of their words.

    The similarity is the number of distinct words in both by that in either. Texts
    are compared word by word only where their rarest words and a digest of all their
    words leave it open. No pair is missed.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0, and 1 at most")
    spark = commands.sparkSession
    texts = commands.select("command_text").distinct().select(normalize_text("command_text").alias("text")).where("text != ''").distinct()
    texts = write_table(texts.withColumn("id", F.monotonically_increasing_id()), new_folder(spark, "command_texts"))
    sets = write_table(_word_sets(texts), new_folder(spark, "command_word_sets"))
    close = write_table(_close_sets(sets, min_similarity), new_folder(spark, "close_commands"))
    known = texts.join(sets, "id")
    for side in "ab":
        close = close.join(known.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"), F.col("words").alias(f"words_{side}")), side)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similarity = shared / (F.size("words_a") + F.size("words_b") - shared)
    pairs = close.select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), similarity.alias("similarity"))
    return pairs.where(F.col("similarity") >= F.lit(min_similarity))


def command_patterns(commands: DataFrame, min_values: int = 10) -> DataFrame:
    """Texts that differ in one word, written as ``*``, with ``min_values`` or more
    different words there, and how many commands and speakers use them.

    Words are only looked at in distinct texts; commands and speakers are counted for
    the patterns that remain.
    """
    spark = commands.sparkSession
    spoken = commands.select("command_id", "user_id", normalize_text("command_text").alias("text")).where("text != ''").distinct()
    uses = write_table(spoken.groupBy("text", "user_id").agg(F.count(F.lit(1)).alias("n")), new_folder(spark, "command_uses"))
    texts = uses.select("text").distinct().withColumn("words", F.split("text", " ")).where(F.size("words") > 1)
    slots = texts.select("text", "words", F.posexplode("words").alias("at", "word"))
    before, after = F.slice("words", F.lit(1), F.col("at")), F.slice("words", F.col("at") + 2, F.size("words"))
    pattern = F.concat_ws(" ", before, F.array(F.lit("*")), after)
    slots = slots.select("text", pattern.alias("pattern"), (F.col("at") + 1).alias("slot_position"))
    slots = write_table(slots, new_folder(spark, "command_slots"))
    # Texts of one pattern differ in the slot alone, so each has its own word.
    chosen = slots.groupBy("pattern", "slot_position").agg(F.count(F.lit(1)).alias("slot_values")).where(F.col("slot_values") >= min_values)
    speakers = slots.join(chosen, ["pattern", "slot_position"]).join(uses, "text")
    speakers = speakers.groupBy("pattern", "slot_position", "slot_values", "user_id").agg(F.sum("n").alias("n"))
    return speakers.groupBy("pattern", "slot_position", "slot_values").agg(
        F.sum("n").alias("commands"), F.count(F.lit(1)).alias("speakers")
    )


def run_similar_commands(spark: SparkSession, root: str) -> DataFrame:
    return similar_commands(read_raw(spark, root, "voice_commands"))


def run_command_patterns(spark: SparkSession, root: str) -> DataFrame:
    return command_patterns(read_raw(spark, root, "voice_commands"))


# --- the same results in plain SQL, for checking ------------------------------------

_TEXT = "lower(trim(regexp_replace(command_text, '\\s+', ' ', 'g')))"

SIMILAR_COMMANDS_SQL = f"""
WITH t AS (SELECT text, list_distinct(string_split(text, ' ')) AS w FROM (SELECT DISTINCT {_TEXT} AS text FROM voice_commands) WHERE text != ''),
p AS (
  SELECT a.text AS text_a, b.text AS text_b, len(list_intersect(a.w, b.w)) AS n, len(a.w) + len(b.w) AS both_sizes
  FROM t a JOIN t b ON a.text < b.text
)
SELECT text_a, text_b, n / (both_sizes - n) AS similarity FROM p WHERE n / (both_sizes - n) >= 0.7
"""

COMMAND_PATTERNS_SQL = f"""
WITH c AS (SELECT DISTINCT command_id, user_id, {_TEXT} AS text FROM voice_commands),
w AS (SELECT *, string_split(text, ' ') AS words FROM c WHERE text != ''),
s AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM w WHERE len(words) > 1)
SELECT array_to_string(list_slice(words, 1, place - 1) || ['*'] || list_slice(words, place + 1, len(words)), ' ') AS pattern, CAST(place AS INT) AS slot_position,
       count(DISTINCT words[place]) AS slot_values, count(*) AS commands, count(DISTINCT user_id) AS speakers
FROM s GROUP BY ALL HAVING count(DISTINCT words[place]) >= 10
"""
