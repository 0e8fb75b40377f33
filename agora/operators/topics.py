"""Topics of questions, found from which questions the same members like.

Questions start in a fixed number of arbitrary topics. In each round half of
them, another half each time, look at the topics of all other likes of their
likers and move to the one that is most overrepresented there. Members count
their likes per topic first, so no two questions of a member are ever paired.
Weights are whole numbers, whose sums don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.steps import StepTables

TOPICS = 32
ROUNDS = 20
_UNIT = 10 ** 9


def question_topics(likes: DataFrame, topics: int = TOPICS, rounds: int = ROUNDS) -> DataFrame:
    """(question_id, topic_id, size) of every question liked by a member with two likes or more.

    A topic is named by its lowest question. There are at most ``topics``.
    """
    store = StepTables(likes.sparkSession, "topics")
    pairs = likes.filter("author_id IS NOT NULL AND question_id IS NOT NULL").select(
        F.col("author_id").alias("member"), F.col("question_id").alias("question")).distinct()
    active = pairs.groupBy("member").agg(F.count("*").alias("n")).filter("n > 1").select(
        "member", F.floor(F.lit(_UNIT) / (F.col("n") - 1)).alias("weight"))
    liked = store.keep(pairs.join(active, "member"))
    total = max(liked.count(), 1)
    # ``own`` is what the question's likes add to its own topic.
    state = store.keep(liked.groupBy("question").agg(F.count("*").alias("likes"), F.sum("weight").alias("own"))
                       .withColumn("topic", F.pmod(F.xxhash64("question"), F.lit(topics)).cast("int")))
    for number in range(rounds):
        interests = liked.join(state.select("question", "topic"), "question").groupBy("member", "topic").agg(
            F.count("*").alias("n"))
        seen = liked.join(interests, "member").groupBy("question", "topic").agg(
            F.sum(F.col("n") * F.col("weight")).alias("seen"))
        # One row per topic.
        sizes = F.broadcast(state.groupBy("topic").agg(F.sum("likes").alias("topic_likes")))
        here = F.col("topic") == F.col("current")
        expected = F.col("likes") * (F.col("topic_likes") - F.when(here, F.col("likes")).otherwise(0)) / total
        score = F.col("seen") - F.when(here, F.col("own")).otherwise(0) - expected * _UNIT
        best = (seen.join(state.withColumnRenamed("topic", "current"), "question").join(sizes, "topic")
                .groupBy("question").agg(F.max(F.struct(score.alias("score"), (-F.col("topic")).alias("topic"))).alias("best")))
        turn = F.pmod(F.xxhash64(F.lit(number), F.col("question")), F.lit(2)) == 0
        moved = store.keep(state.join(best, "question").select(
            "question", "likes", "own", F.when(turn, -F.col("best.topic")).otherwise(F.col("topic")).alias("topic"),
            (F.col("topic") != -F.col("best.topic")).alias("restless")))
        store.keep_only(liked, moved)
        state = moved.drop("restless")
        if moved.where("restless").isEmpty():
            break
    named = state.groupBy("topic").agg(F.min("question").alias("topic_id"), F.count("*").alias("size"))
    return state.join(F.broadcast(named), "topic").select(F.col("question").alias("question_id"), "topic_id", "size")
