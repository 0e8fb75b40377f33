"""Suggesting the member that a misspelt author name most likely means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import fold_name

DEFAULT_MAX_DISTANCE = 2


def draft_author_repairs(users: DataFrame, question_drafts: DataFrame, reply_drafts: DataFrame,
                         max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """The closest member for each author name of the drafts that no member has exactly.

    Names are compared without regard to case, surrounding white space and
    Unicode form. ``distance`` counts the characters to insert, delete or
    replace; names further than ``max_distance`` from every member have no row.
    Among equally close members the lowest id is suggested. ``drafts`` counts
    the drafts under the name. Null names neither ask for nor get a suggestion.
    """
    named = users.where("name IS NOT NULL").select("id", "name")
    unknown = (question_drafts.select("author_name").union(reply_drafts.select("author_name"))
               .where("author_name IS NOT NULL").groupBy("author_name").agg(F.count("*").alias("drafts"))
               .join(named, F.col("author_name") == F.col("name"), "left_anti")
               .withColumn("wanted", fold_name(F.col("author_name"))))
    # One row per spelling, so common names cost no more than rare ones.
    members = (named.groupBy("name").agg(F.min("id").alias("id")).withColumn("known", fold_name(F.col("name")))
               .groupBy("known").agg(F.min(F.struct("id", "name")).alias("member")))
    closest = (_close_names(unknown.select("wanted").distinct(), members.select("known"), max_distance)
               .join(members, "known").groupBy("wanted")
               .agg(F.min(F.struct("distance", "member")).alias("best")))
    return unknown.join(closest, "wanted").select(
        "author_name", F.col("best.member.id").alias("user_id"), F.col("best.member.name").alias("user_name"),
        "best.distance", "drafts")


def _close_names(wanted: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of names at most ``max_distance`` apart, with their ``distance``.

    A known name is cut into one part more than there may be changes. One part
    then stands unchanged in the other name, moved by at most ``max_distance``
    places, so the names meet in an equi-join on that part.
    """
    parts = max_distance + 1
    start = F.floor(F.col("part") * F.col("length") / parts).cast("int")
    width = F.floor((F.col("part") + 1) * F.col("length") / parts).cast("int") - start
    part = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))

    cut = (known.withColumn("length", F.char_length("known")).withColumn("part", part)
           .select("known", "length", "part", F.col("known").substr(start + 1, width).alias("piece")))
    size = F.char_length("wanted")
    windows = (wanted.withColumn("length", F.explode(F.sequence(F.greatest(size - max_distance, F.lit(0)),
                                                                size + max_distance)))
               .withColumn("part", part).withColumn("width", width)
               .withColumn("at", F.explode(F.sequence(start - max_distance, start + max_distance)))
               .where((F.col("at") >= 0) & (F.col("at") + F.col("width") <= size))
               .select("wanted", "length", "part", F.col("wanted").substr(F.col("at") + 1, F.col("width")).alias("piece"))
               .distinct())
    return (windows.join(cut, ["length", "part", "piece"])
            .select("wanted", "known", F.levenshtein("wanted", "known", max_distance).alias("distance"))
            .where("distance >= 0"))
