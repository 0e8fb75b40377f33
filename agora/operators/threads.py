"""Reply-thread walks: depth and root, ancestor pairs, thread sizes and cycles.

Replies form a forest through ``parent_id``. Walking it needs iteration, which
runs as a short driver loop of DataFrame joins; each round's state is
checkpointed to the session's reliable checkpoint folder, so lineage stays
one round long and a lost executor recomputes at most one round. The only
values that reach the driver are row counts that decide when to stop.

* ``reply_depth`` uses pointer jumping: each round, every unfinished reply
  jumps to its anchor's anchor, so a thread of depth d resolves in about
  log2(d) + 1 rounds. Finished replies are set aside and not written again.
* ``reply_descendants`` walks up one link per round and writes each round's
  pairs; the number of rounds is the deepest thread.
* ``reply_cycles`` finds replies whose walk never ends (those left unresolved
  by ``reply_depth``) and locates the cycles among them by repeated squaring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint_root
from agora.sources.forum import Forum


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _nodes(forum: Forum) -> DataFrame:
    """Distinct existing replies with their parent link and question."""
    return forum.replies.select("id", "parent_id", "question_id", "author_id").dropDuplicates(["id"])


def _links(nodes: DataFrame) -> DataFrame:
    """(child, parent) for every link whose parent exists."""
    parents = nodes.select(F.col("id").alias("parent"))
    return (nodes.filter(F.col("parent_id").isNotNull())
            .select(F.col("id").alias("child"), F.col("parent_id").alias("parent"))
            .join(parents, "parent", "left_semi"))


def reply_depth(forum: Forum) -> DataFrame:
    """Depth, top-level ancestor and a broken flag for every reply.

    depth counts links up to a reply with NULL parent (the root). A link to a
    missing reply ends the walk at the last existing reply (root) with
    ``broken`` true. Replies whose walk never ends (cycles, or leading into
    one) get NULL depth and root, and ``broken`` true.
    """
    nodes = _nodes(forum)
    exists = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("parent_exists"))
    start = _materialize(nodes.join(exists, "parent_id", "left").select(
        F.col("id").alias("reply_id"), "question_id",
        F.when(F.col("parent_exists"), F.col("parent_id")).alias("anchor"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent_exists").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("parent_exists").isNull(), F.lit(0)).alias("depth"),
        (F.col("parent_id").isNotNull() & F.col("parent_exists").isNull()).alias("broken"),
    ))
    finished, pending = [start.where("root_id IS NOT NULL")], start.where("root_id IS NULL")
    left, before = pending.count(), None
    # Every round finishes at least one reply, unless all that are left never end.
    while left and left != before:
        target = reduce(DataFrame.unionByName, [*finished, pending]).select(
            F.col("reply_id").alias("anchor"), F.col("anchor").alias("t_anchor"),
            F.col("dist").alias("t_dist"), F.col("root_id").alias("t_root"),
            F.col("depth").alias("t_depth"), F.col("broken").alias("t_broken"))
        stepped = _materialize(pending.join(target, "anchor").select(
            "reply_id", "question_id", F.col("t_anchor").alias("anchor"),
            (F.col("dist") + F.col("t_dist")).alias("dist"), F.col("t_root").alias("root_id"),
            (F.col("dist") + F.col("t_depth")).alias("depth"), F.col("t_broken").alias("broken")))
        finished.append(stepped.where("root_id IS NOT NULL"))
        pending = stepped.where("root_id IS NULL")
        before, left = left, pending.count()
    return reduce(DataFrame.unionByName, [*finished, pending]).select(
        "reply_id", "question_id", F.col("depth").cast("int").alias("depth"), "root_id",
        (F.col("root_id").isNull() | F.col("broken")).alias("broken"))


def thread_depth_histogram(forum: Forum) -> DataFrame:
    """Replies per question and depth; those on or below a parent cycle have depth NULL."""
    return (reply_depth(forum).groupBy("question_id", "depth")
            .agg(F.count(F.lit(1)).alias("replies")))


def reply_descendants(forum: Forum) -> DataFrame:
    """Every (ancestor, descendant, distance) pair over existing replies.

    Round k holds the pairs at distance k; it comes from round k - 1 by one
    join with the parent links. A reply is never its own descendant. Walks
    that would go around a cycle again are cut by dropping pairs already
    found, which only concerns the replies whose walk never ends.
    """
    nodes = _nodes(forum)
    links = _materialize(_links(nodes))
    endless = reply_depth(forum).filter(F.col("root_id").isNull()).select(
        F.col("reply_id").alias("descendant_id"), F.lit(True).alias("endless"))
    frontier = _materialize(links.select(F.col("parent").alias("ancestor_id"),
                                         F.col("child").alias("descendant_id"),
                                         F.lit(1).alias("distance"))
                            .filter(F.col("ancestor_id") != F.col("descendant_id")))
    rounds = [frontier]
    seen_cyclic = frontier.join(endless, "descendant_id", "left_semi")
    while not frontier.isEmpty():
        step = (frontier.join(links.withColumnRenamed("child", "ancestor_id"), "ancestor_id")
                .select(F.col("parent").alias("ancestor_id"), "descendant_id",
                        (F.col("distance") + 1).alias("distance"))
                .filter(F.col("ancestor_id") != F.col("descendant_id")))
        plain = step.join(endless, "descendant_id", "left_anti")
        cyclic = (step.join(endless, "descendant_id", "left_semi")
                  .join(seen_cyclic, ["ancestor_id", "descendant_id"], "left_anti"))
        frontier = _materialize(plain.unionByName(cyclic))
        seen_cyclic = _materialize(seen_cyclic.unionByName(
            frontier.join(endless, "descendant_id", "left_semi")))
        rounds.append(frontier)
    pairs = reduce(DataFrame.unionByName, rounds)
    return pairs.select("ancestor_id", "descendant_id", F.col("distance").cast("int"))


def thread_sizes(forum: Forum) -> DataFrame:
    """Size, deepest distance and distinct authors of the thread under each top-level reply.

    A thread is the top reply and every reply whose walk ends at it, so this is
    one aggregation over ``reply_depth`` grouped by root, with no pair table.
    """
    depth = reply_depth(forum).filter(~F.col("broken"))
    authors = _nodes(forum).select(F.col("id").alias("reply_id"), "author_id")
    tops = _nodes(forum).filter(F.col("parent_id").isNull()).select(
        F.col("id").alias("root_id"), "question_id")
    stats = (depth.join(authors, "reply_id").groupBy("root_id")
             .agg(F.count(F.lit(1)).alias("size"), F.max("depth").alias("max_depth"),
                  F.countDistinct("author_id").alias("authors")))
    return tops.join(stats, "root_id").select(
        "root_id", "question_id", F.col("size").cast("long"),
        F.col("max_depth").cast("int"), F.col("authors").cast("long"))


def reply_cycles(forum: Forum) -> DataFrame:
    """Replies lying on a cycle of parent links, with the cycle's lowest id and length.

    Among replies whose walk never ends, jumping 2^k links lands on a cycle
    once 2^k exceeds the longest lead-in, so the set of jump targets shrinks
    to exactly the cycle replies; it is squared until it stops shrinking. The
    lowest id on each cycle comes from the same doubling over minima.
    """
    endless = reply_depth(forum).filter(F.col("root_id").isNull()).select(
        F.col("reply_id").alias("child"))
    jumps = _materialize(_links(_nodes(forum)).join(endless, "child", "left_semi"))
    size = jumps.select("parent").distinct().count()
    while size:
        squared = _materialize(jumps.join(
            jumps.select(F.col("child").alias("parent"), F.col("parent").alias("next")), "parent")
            .select("child", F.col("next").alias("parent")))
        new_size = squared.select("parent").distinct().count()
        jumps = squared
        if new_size == size:
            break
        size = new_size
    on_cycle = jumps.select(F.col("parent").alias("reply_id")).distinct()
    links = _links(_nodes(forum)).join(on_cycle.select(F.col("reply_id").alias("child")),
                                       "child", "left_semi")
    state = _materialize(links.select(F.col("child").alias("reply_id"),
                                      F.col("parent").alias("jump"),
                                      F.least("child", "parent").alias("low")))
    while not state.isEmpty():
        ahead = state.select(F.col("reply_id").alias("jump"), F.col("jump").alias("next"),
                             F.col("low").alias("next_low"))
        stepped = _materialize(state.join(ahead, "jump").select(
            "reply_id", F.col("next").alias("jump"), F.least("low", "next_low").alias("low")))
        changed = stepped.join(state, ["reply_id", "low"], "left_anti").count()
        state = stepped
        if changed == 0:
            break
    lengths = state.groupBy("low").agg(F.count(F.lit(1)).alias("cycle_length"))
    return state.join(lengths, "low").select(
        "reply_id", F.col("low").alias("cycle_id"), F.col("cycle_length").cast("int"))


# The same answers as recursive SQL over the replies table. Each walk is
# bounded by the number of replies, so a cycle ends the recursion too.
REPLY_DESCENDANTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id, parent_id FROM replies),
links AS (SELECT c.id AS child, c.parent_id AS parent FROM nodes c JOIN nodes p ON p.id = c.parent_id),
walk(ancestor_id, descendant_id, distance) AS (
  SELECT parent, child, 1 FROM links
  UNION ALL
  SELECT l.parent, w.descendant_id, w.distance + 1 FROM walk w JOIN links l ON l.child = w.ancestor_id
  WHERE w.distance < (SELECT count(*) FROM nodes))
SELECT ancestor_id, descendant_id, CAST(min(distance) AS INT) AS distance
FROM walk WHERE ancestor_id <> descendant_id GROUP BY ancestor_id, descendant_id
"""

REPLY_DEPTH_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id, parent_id, question_id FROM replies),
bound AS (SELECT count(*) AS n FROM nodes),
walk(reply_id, cur, steps) AS (
  SELECT id, id, 0 FROM nodes
  UNION ALL
  SELECT w.reply_id, p.id, w.steps + 1 FROM walk w JOIN nodes c ON c.id = w.cur
  JOIN nodes p ON p.id = c.parent_id WHERE w.steps < (SELECT n FROM bound)),
ends AS (SELECT reply_id, max(steps) AS steps, arg_max(cur, steps) AS last FROM walk GROUP BY reply_id)
SELECT r.id AS reply_id, r.question_id,
       CASE WHEN e.steps >= b.n THEN NULL ELSE CAST(e.steps AS INT) END AS depth,
       CASE WHEN e.steps >= b.n THEN NULL ELSE e.last END AS root_id,
       CASE WHEN e.steps >= b.n THEN TRUE ELSE l.parent_id IS NOT NULL END AS broken
FROM nodes r JOIN ends e ON e.reply_id = r.id JOIN nodes l ON l.id = e.last CROSS JOIN bound b
"""

THREAD_DEPTH_HISTOGRAM_SQL = f"""
SELECT question_id, depth, count(*) AS replies FROM ({REPLY_DEPTH_SQL}) GROUP BY question_id, depth"""

THREAD_SIZES_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id, parent_id, question_id, author_id FROM replies),
walk(root_id, reply_id, d) AS (
  SELECT id, id, 0 FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT w.root_id, c.id, w.d + 1 FROM walk w JOIN nodes c ON c.parent_id = w.reply_id)
SELECT t.id AS root_id, t.question_id, count(*) AS size, CAST(max(w.d) AS INT) AS max_depth,
       count(DISTINCT n.author_id) AS authors
FROM walk w JOIN nodes n ON n.id = w.reply_id JOIN nodes t ON t.id = w.root_id
GROUP BY t.id, t.question_id
"""

REPLY_CYCLES_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id, parent_id FROM replies),
links AS (SELECT c.id AS child, c.parent_id AS parent FROM nodes c JOIN nodes p ON p.id = c.parent_id),
walk(ancestor_id, descendant_id, distance) AS (
  SELECT parent, child, 1 FROM links
  UNION ALL
  SELECT l.parent, w.descendant_id, w.distance + 1 FROM walk w JOIN links l ON l.child = w.ancestor_id
  WHERE w.distance < (SELECT count(*) FROM nodes)),
on_cycle AS (SELECT descendant_id AS reply_id, min(distance) AS cycle_length FROM walk
             WHERE ancestor_id = descendant_id GROUP BY descendant_id)
SELECT c.reply_id, min(w.ancestor_id) AS cycle_id, CAST(c.cycle_length AS INT) AS cycle_length
FROM on_cycle c JOIN walk w ON w.descendant_id = c.reply_id
JOIN on_cycle a ON a.reply_id = w.ancestor_id
GROUP BY c.reply_id, c.cycle_length
"""


def question_thread_export(forum: Forum) -> DataFrame:
    """Every question with its reply tree, one row per reply in tree order.

    The tree is carried by ``path``: the ids from the top-level reply down to
    the reply itself, so sorting by (question_id, path) lists each thread
    depth first, every reply right after its parent, the way a nested
    document reads. A question without replies gets one row with NULL reply
    columns. Author names come from users (NULL when the author is unknown).
    Replies whose walk never reaches a top-level reply (a missing parent or a
    cycle) are exported at the top of their question with the part of the
    path that exists.

    Keeping one row per reply, instead of one nested value per question,
    means no question's thread is ever gathered into a single row or task;
    ``write_thread_export`` writes the rows range-partitioned in that order.
    """
    nodes = _nodes(forum)
    pairs = reply_descendants(forum)
    ancestors = (pairs.groupBy("descendant_id")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("distance"),
                                                           F.col("ancestor_id"))), asc=False)
                      .alias("up")))
    names = forum.users.select(F.col("id").alias("author_id"), "name").dropDuplicates(["author_id"])
    replies = (nodes.join(ancestors, nodes["id"] == ancestors["descendant_id"], "left")
               .select(F.col("id").alias("reply_id"), "question_id", "parent_id", "author_id",
                       F.concat(F.coalesce(F.transform("up", lambda s: s["ancestor_id"]),
                                           F.array().cast("array<bigint>")),
                                F.array(F.col("id"))).alias("path"))
               .join(names, "author_id", "left")
               .join(forum.replies.select(F.col("id").alias("reply_id"), "body")
                     .dropDuplicates(["reply_id"]), "reply_id")
               .select("question_id", "reply_id", "parent_id",
                       (F.size("path") - 1).alias("depth"), "path",
                       F.col("author_id").alias("reply_author_id"),
                       F.col("name").alias("reply_author_name"),
                       F.col("body").alias("reply_body")))
    questions = (forum.questions.dropDuplicates(["id"])
                 .join(names, "author_id", "left")
                 .select(F.col("id").alias("question_id"), "title",
                         F.col("body").alias("question_body"),
                         F.col("author_id").alias("question_author_id"),
                         F.col("name").alias("question_author_name")))
    return questions.join(replies, "question_id", "left").select(
        "question_id", "title", "question_body", "question_author_id", "question_author_name",
        "reply_id", "parent_id", "depth", "path", "reply_author_id", "reply_author_name",
        "reply_body")


def write_thread_export(export: DataFrame, path: str, files: int = 200) -> None:
    """Write the export as JSON lines in thread order, range-partitioned so a
    very large thread is split over several files."""
    (export.repartitionByRange(files, "question_id", "path")
     .sortWithinPartitions("question_id", "path")
     .write.mode("overwrite").json(path))
