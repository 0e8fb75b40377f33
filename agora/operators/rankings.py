"""Top-n rankings of questions and members.

Plan shape for the question rankings: count distinct edge ids per question
(partial aggregation absorbs the hot question), keep only questions that
exist with a semi join on the narrow id column, take the top n, and only then
join the n winners back to ``questions`` for their text. Wide title and body
columns never enter a shuffle. When ``n`` is bounded the winners are
broadcast to that last join; ``n < 0`` ranks everything with the partitioned
numbering of ``agora.plans.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import author_karma, edge_counts
from agora.plans.ordering import rank_top
from agora.sources.forum import Forum

# Largest n whose winners are broadcast to the final join; above it the
# planner chooses (adaptive execution still broadcasts when they are small).
BROADCAST_TOP_N = 100_000

# SQL for the same answers, used to test the operators (DuckDB dialect).
MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id AS id, count(DISTINCT id) AS number_of_likes
           FROM question_likes WHERE question_id IN (SELECT id FROM questions) GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY number_of_likes DESC, id) AS rank, * FROM c)
SELECT r.rank, q.id, q.title, q.body, q.author_id, r.number_of_likes
FROM r JOIN (SELECT DISTINCT * FROM questions) q ON q.id = r.id
WHERE {n} < 0 OR r.rank <= {n}"""
MOST_FOLLOWED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id AS id, count(DISTINCT id) AS number_of_follows
           FROM question_follows WHERE question_id IN (SELECT id FROM questions) GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY number_of_follows DESC, id) AS rank, * FROM c)
SELECT r.rank, q.id, q.title, q.body, q.author_id, r.number_of_follows
FROM r JOIN (SELECT DISTINCT * FROM questions) q ON q.id = r.id
WHERE {n} < 0 OR r.rank <= {n}"""
TOP_KARMA_USERS_SQL = """
WITH c AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     q AS (SELECT DISTINCT id, author_id FROM questions WHERE author_id IS NOT NULL),
     k AS (SELECT q.author_id AS user_id, count(*) AS questions,
                  avg(coalesce(c.n, 0)) AS average_karma
           FROM q LEFT JOIN c ON q.id = c.question_id GROUP BY 1),
     u AS (SELECT DISTINCT id, name FROM users),
     r AS (SELECT row_number() OVER (ORDER BY k.average_karma DESC, k.questions DESC, u.id)
                  AS rank, u.id AS user_id, u.name, k.questions, k.average_karma
           FROM u JOIN k ON u.id = k.user_id)
SELECT * FROM r WHERE rank <= {n}"""
USER_BEST_QUESTION_SQL = """
WITH c AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     q AS (SELECT DISTINCT id, title, author_id FROM questions WHERE author_id IS NOT NULL),
     s AS (SELECT q.author_id AS user_id, q.id AS question_id, q.title,
                  coalesce(c.n, 0) AS number_of_likes,
                  row_number() OVER (PARTITION BY q.author_id
                                     ORDER BY coalesce(c.n, 0) DESC, q.id) AS pos
           FROM q LEFT JOIN c ON q.id = c.question_id)
SELECT user_id, question_id, title, number_of_likes FROM s WHERE pos = 1"""


def _check_n(n) -> int:
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"n must be an integer, not {type(n).__name__}")
    return n


def _rank_questions(forum: Forum, edges: DataFrame, out: str, n: int) -> DataFrame:
    n = _check_n(n)
    counts = edge_counts(edges, out).withColumnRenamed("question_id", "id")
    present = counts.join(forum.questions.select("id"), "id", "left_semi")
    order = [F.col(out).desc(), F.col("id").asc()]
    winners = rank_top(present, order, n)
    if 0 <= n <= BROADCAST_TOP_N:
        winners = F.broadcast(winners)
    text = forum.questions.select("id", "title", "body", "author_id")
    return (text.join(winners, "id").dropDuplicates(["id"])
            .select("rank", "id", "title", "body", "author_id", out))


def most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n questions with the most like rows, ranked; ties by lower id."""
    return _rank_questions(forum, forum.question_likes, "number_of_likes", n)


def most_followed_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n questions with the most follow rows, ranked; ties by lower id."""
    return _rank_questions(forum, forum.question_follows, "number_of_follows", n)


# The same rankings reached from the questions side.
most_liked = most_liked_questions
most_followed = most_followed_questions


def top_karma_users(forum: Forum, n: int = 10) -> DataFrame:
    """The n existing members with the highest average karma.

    Ties go to more questions written, then the lower id.
    """
    n = _check_n(n)
    karma = author_karma(forum).select("user_id", "questions", "average_karma")
    members = forum.users.select(F.col("id").alias("user_id"), "name").dropDuplicates(["user_id"])
    scored = members.join(karma, "user_id")
    order = [F.col("average_karma").desc(), F.col("questions").desc(), F.col("user_id").asc()]
    return rank_top(scored, order, n).select("rank", "user_id", "name", "questions",
                                             "average_karma")


def user_best_question(forum: Forum) -> DataFrame:
    """Each author's most liked question; ties go to the lower question id.

    One row per non-NULL author of a question, unliked questions counting 0.
    The winner is the maximum of a (likes, -id) struct per author, an
    aggregate that combines partially, so a prolific author is no hot group.
    """
    likes = edge_counts(forum.question_likes, "n").withColumnRenamed("question_id", "id")
    written = (forum.questions.select("id", "author_id", "title")
               .filter(F.col("author_id").isNotNull()).dropDuplicates(["id"]))
    best = (written.join(likes, "id", "left")
            .groupBy(F.col("author_id").alias("user_id"))
            .agg(F.max(F.struct(F.coalesce(F.col("n"), F.lit(0)).alias("likes"),
                                (-F.col("id")).alias("neg_id"),
                                F.col("id"), F.col("title"))).alias("best")))
    return best.select("user_id", F.col("best.id").alias("question_id"),
                       F.col("best.title").alias("title"),
                       F.col("best.likes").cast("long").alias("number_of_likes"))
