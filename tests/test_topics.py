"""Question topics: quality on the stored likes, planted groups, and equal reruns."""

from __future__ import annotations

import random
from collections import Counter

from agora.operators.topics import question_topics
from agora.plans import jobs
from agora.sources.forum import read_table
from agora.sources.schemas import TOPIC_LIKES


def quality(pairs: set, topic_of: dict) -> float:
    """Mean share of a member's other likes in the topic of each like, less what chance gives."""
    degree = Counter(m for m, _ in pairs)
    pairs = [(m, q) for m, q in pairs if degree[m] > 1]
    shared = Counter((m, topic_of[q]) for m, q in pairs)
    same = sum((shared[m, topic_of[q]] - 1) / (degree[m] - 1) for m, q in pairs) / len(pairs)
    return same - sum((n / len(pairs)) ** 2 for n in Counter(topic_of[q] for _, q in pairs).values())


def test_stored_likes(spark, sf_small):
    likes = read_table(spark, sf_small, "topic_likes")
    pairs = {(r.author_id, r.question_id) for r in likes.collect() if None not in (r.author_id, r.question_id)}
    rows = jobs.question_topics(spark, sf_small).collect()
    topic_of = {r.question_id: r.topic_id for r in rows}
    degree = Counter(m for m, _ in pairs)
    assert len(rows) == len(topic_of) and set(topic_of) == {q for m, q in pairs if degree[m] > 1}
    sizes, lowest = Counter(topic_of.values()), {}
    for q, t in topic_of.items():
        lowest[t] = min(q, lowest.get(t, q))
    assert all(r["size"] == sizes[r.topic_id] and lowest[r.topic_id] == r.topic_id for r in rows)
    assert quality(pairs, topic_of) >= 0.3
    assert set(question_topics(likes.repartition(7)).collect()) == set(rows)


def test_planted_groups_and_odd_rows(spark):
    pick = random.Random(2)
    rows = [(i, m, 100 * (m % 4) + pick.randrange(25)) for i, m in enumerate(pick.choices(range(200), k=3000))]
    rows += rows[:50] + [(9000, None, 1), (9001, 5, None), (9002, 999, 7777)]
    got = {r.question_id: r.topic_id for r in question_topics(spark.createDataFrame(rows, TOPIC_LIKES)).collect()}
    assert 7777 not in got and len(got) == 100
    assert all(len({q // 100 for q in got if got[q] == t}) == 1 for t in set(got.values()))
    assert question_topics(spark.createDataFrame([], TOPIC_LIKES)).count() == 0
