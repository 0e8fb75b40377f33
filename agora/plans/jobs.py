"""Ready-to-run jobs: each reads the tables under a folder and returns its result.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and reads
the Parquet tables ``<base_dir>/<table>.parquet`` with their declared
schemas. Parameters take the defaults below; call the operators directly for
other values. Jobs that write (imports, saves, copies, streams) write under a
fresh folder inside the session's checkpoint root (``spark.checkpoint.dir``,
a shared folder on a cluster) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.functions.keys import once_by_repeats
from agora.operators import (consistency, cooccurrence, cores, count_merge, double_submits, graphs,
                             integrity, lookups, metrics, mutations, name_history, name_repairs, rankings,
                             rating_model, recommendations, relations, reviews, search, shared_likers,
                             similarity, sketches, social, threads, topics)
from agora.plans import batch_import, reports
from agora.session import scratch_path
from agora.sources import additions, io
from agora.sources.forum import load_forum, read_table
from agora.streaming import counts as stream_counts
from agora.streaming import notifications
from agora.streaming import reviews as stream_reviews

# Default parameters. Question 1 and member 2 are the busiest keys of the forum.
DEFAULT_USER_ID = 2
DEFAULT_QUESTION_ID = 1
DEFAULT_REPLY_ID = 1
DEFAULT_FOLLOW_ID = 1
DEFAULT_LIKE_ID = 1
DEFAULT_NAME = "Junmi"
DEFAULT_TOP_N = 10
DEFAULT_PAGE_SIZE = 20
DEFAULT_LATE_THRESHOLD_US = 3_600_000_000


def _forum(spark: SparkSession, base_dir: str):
    return load_forum(spark, base_dir)


# Scans and lookups.
def users_all(spark, base_dir):
    return lookups.users_all(_forum(spark, base_dir))


def questions_all(spark, base_dir):
    return lookups.questions_all(_forum(spark, base_dir))


def project_entity(spark, base_dir):
    """Like edges shaped as questions: the like's id and author_id, NULL title and body."""
    return lookups.project_entity(read_table(spark, base_dir, "question_likes"), "questions")


def user_by_id(spark, base_dir):
    return lookups.user_by_id(_forum(spark, base_dir), DEFAULT_USER_ID)


def question_by_id(spark, base_dir):
    return lookups.question_by_id(_forum(spark, base_dir), DEFAULT_QUESTION_ID)


def reply_by_id(spark, base_dir):
    return lookups.reply_by_id(_forum(spark, base_dir), DEFAULT_REPLY_ID)


def follow_by_id(spark, base_dir):
    return lookups.follow_by_id(_forum(spark, base_dir), DEFAULT_FOLLOW_ID)


def like_by_id(spark, base_dir):
    return lookups.like_by_id(_forum(spark, base_dir), DEFAULT_LIKE_ID)


def user_by_name(spark, base_dir):
    return lookups.user_by_name(_forum(spark, base_dir), DEFAULT_NAME)


def questions_by_author(spark, base_dir):
    return lookups.questions_by_author(_forum(spark, base_dir), DEFAULT_USER_ID)


def replies_by_user(spark, base_dir):
    return lookups.replies_by_user(_forum(spark, base_dir), DEFAULT_USER_ID)


def replies_by_question(spark, base_dir):
    return lookups.replies_by_question(_forum(spark, base_dir), DEFAULT_QUESTION_ID)


# Relationship joins.
def followers_for_question(spark, base_dir):
    return relations.followers_for_question(_forum(spark, base_dir), DEFAULT_QUESTION_ID)


def followed_questions_for_user(spark, base_dir):
    return relations.followed_questions_for_user(_forum(spark, base_dir), DEFAULT_USER_ID)


def likers_for_question(spark, base_dir):
    return relations.likers_for_question(_forum(spark, base_dir), DEFAULT_QUESTION_ID)


def liked_questions_for_user(spark, base_dir):
    return relations.liked_questions_for_user(_forum(spark, base_dir), DEFAULT_USER_ID)


def question_followers(spark, base_dir):
    return relations.question_followers(_forum(spark, base_dir))


def user_followed_questions(spark, base_dir):
    return relations.user_followed_questions(_forum(spark, base_dir))


def question_likers(spark, base_dir):
    return relations.question_likers(_forum(spark, base_dir))


def user_liked_questions(spark, base_dir):
    return relations.user_liked_questions(_forum(spark, base_dir))


def user_authored_questions(spark, base_dir):
    return relations.user_authored_questions(_forum(spark, base_dir))


def user_authored_replies(spark, base_dir):
    return relations.user_authored_replies(_forum(spark, base_dir))


def question_replies(spark, base_dir):
    return relations.question_replies(_forum(spark, base_dir))


def question_author(spark, base_dir):
    return relations.question_author(_forum(spark, base_dir))


def reply_author(spark, base_dir):
    return relations.reply_author(_forum(spark, base_dir))


def reply_question(spark, base_dir):
    return relations.reply_question(_forum(spark, base_dir))


def reply_parent(spark, base_dir):
    return relations.reply_parent(_forum(spark, base_dir))


def reply_children(spark, base_dir):
    return relations.reply_children(_forum(spark, base_dir))


# Counts and rankings.
def num_likes_for_question(spark, base_dir):
    return metrics.num_likes_for_question(_forum(spark, base_dir), DEFAULT_QUESTION_ID)


def question_num_likes(spark, base_dir):
    return metrics.question_num_likes(_forum(spark, base_dir))


def question_num_follows(spark, base_dir):
    return metrics.question_num_follows(_forum(spark, base_dir))


def user_average_karma(spark, base_dir):
    return metrics.user_average_karma(_forum(spark, base_dir))


def question_reply_stats(spark, base_dir):
    return metrics.question_reply_stats(_forum(spark, base_dir))


def most_liked_questions(spark, base_dir):
    return rankings.most_liked_questions(_forum(spark, base_dir), DEFAULT_TOP_N)


def most_followed_questions(spark, base_dir):
    return rankings.most_followed_questions(_forum(spark, base_dir), DEFAULT_TOP_N)


def top_karma_users(spark, base_dir):
    return rankings.top_karma_users(_forum(spark, base_dir), DEFAULT_TOP_N)


def user_best_question(spark, base_dir):
    return rankings.user_best_question(_forum(spark, base_dir))


# Integrity checks.
def check_primary_keys(spark, base_dir):
    return integrity.check_primary_keys(_forum(spark, base_dir))


def check_not_null(spark, base_dir):
    return integrity.check_not_null(_forum(spark, base_dir))


def check_foreign_keys(spark, base_dir):
    return integrity.check_foreign_keys(_forum(spark, base_dir))


def orphan_summary(spark, base_dir):
    return integrity.orphan_summary(_forum(spark, base_dir))


def forum_integrity_report(spark, base_dir):
    return integrity.forum_integrity_report(_forum(spark, base_dir))


def repeated_edge_pairs(spark, base_dir):
    return integrity.repeated_edge_pairs(_forum(spark, base_dir))


def repeated_user_names(spark, base_dir):
    return integrity.repeated_user_names(_forum(spark, base_dir))


def repeated_question_titles(spark, base_dir):
    return integrity.repeated_question_titles(_forum(spark, base_dir))


def user_name_variants(spark, base_dir):
    return integrity.user_name_variants(_forum(spark, base_dir))


# Loading, replacing and writing.
def forum_load(spark, base_dir):
    return io.forum_load(spark, base_dir, scratch_path(spark, "forum-load"))


def forum_replace_tables(spark, base_dir):
    forum = _forum(spark, base_dir)
    return io.replace_tables(spark, forum.tables(), scratch_path(spark, "forum-replace"))


def user_insert(spark, base_dir):
    users, changes = read_table(spark, base_dir, "users"), read_table(spark, base_dir,
                                                                       "user_changes")
    return mutations.user_insert(users, changes)


def user_update(spark, base_dir):
    users, changes = read_table(spark, base_dir, "users"), read_table(spark, base_dir,
                                                                       "user_changes")
    return mutations.user_update(users, changes)


def user_save_batch(spark, base_dir):
    """Apply the saves and write the new users table to a new folder, never the input."""
    users, changes = read_table(spark, base_dir, "users"), read_table(spark, base_dir,
                                                                       "user_changes")
    result = mutations.user_save_batch(users, changes)
    target = scratch_path(spark, "users-saved")
    io.write_table(result.rows, target, "users")
    result.rejected.write.parquet(f"{target}/rejected_saves.parquet")
    result.inserted.write.parquet(f"{target}/inserted_ids.parquet")
    return read_table(spark, target, "users")


def user_name_history(spark, base_dir):
    return name_history.user_name_history(read_table(spark, base_dir, "users"),
                                          read_table(spark, base_dir, "user_changes"))


def change_batch_check(spark, base_dir):
    users, changes = read_table(spark, base_dir, "users"), read_table(spark, base_dir,
                                                                       "user_changes")
    return mutations.change_batch_check(users, changes)


def _import_once(spark, folder: str, drafts: DataFrame, resolve) -> DataFrame:
    """Add the accepted drafts below ``folder`` unless that was done before; return them."""
    batch_id = additions.batch_fingerprint(drafts)
    rows = additions.stored_batch(spark, f"{folder}/rows", batch_id)
    if rows is None:
        result = resolve()
        additions.write_batch(result.rejected, f"{folder}/rejected", batch_id)
        rows = additions.write_batch(result.rows, f"{folder}/rows", batch_id)
    return rows


def question_import(spark, base_dir, added_dir=None):
    """Append question drafts to the questions; returns the new rows.

    They are stored below ``added_dir`` (a new folder by default), and
    ``additions.with_added`` reads the table with them. Importing a batch again
    adds nothing. The other imports work alike.
    """
    folder = added_dir or scratch_path(spark, "question-import")
    drafts = read_table(spark, base_dir, "question_drafts")
    return _import_once(spark, folder, drafts, lambda: mutations.question_import(
        additions.with_added(read_table(spark, base_dir, "questions"), folder, "questions"),
        read_table(spark, base_dir, "users"), drafts))


def reply_import(spark, base_dir, added_dir=None):
    """Append reply drafts to the replies, round by round; returns the new rows."""
    folder = added_dir or scratch_path(spark, "reply-import")
    drafts = read_table(spark, base_dir, "reply_drafts")
    return _import_once(spark, folder, drafts, lambda: mutations.reply_import(
        additions.with_added(read_table(spark, base_dir, "replies"), folder, "replies"),
        read_table(spark, base_dir, "questions"), read_table(spark, base_dir, "users"), drafts))


def edge_import(spark, base_dir, added_dir=None):
    """Append follow and like drafts, each to its own table; returns the new rows."""
    folder = added_dir or scratch_path(spark, "edge-import")
    drafts = read_table(spark, base_dir, "edge_drafts")
    return _import_once(spark, folder, drafts, lambda: mutations.edge_import(
        *[additions.with_added(read_table(spark, base_dir, name), folder, name)
          for name in ("question_follows", "question_likes")], drafts))


def forum_batch_import(spark, base_dir):
    """Apply all saves and drafts in turn, writing the five tables to a new folder."""
    batches = [read_table(spark, base_dir, name) for name in
               ("user_changes", "question_drafts", "reply_drafts", "edge_drafts")]
    return batch_import.import_batches(spark, _forum(spark, base_dir), *batches,
                                       scratch_path(spark, "batch-import"))


def forum_consistent_copy(spark, base_dir):
    """Write a copy that meets every constraint; returns the rows left out."""
    return consistency.write_consistent_copy(spark, _forum(spark, base_dir),
                                             scratch_path(spark, "consistent-copy"))


# Reviews.
def review_cards(spark, base_dir):
    return reviews.review_cards(read_table(spark, base_dir, "reviews"))


def review_feed(spark, base_dir):
    return reviews.review_feed(read_table(spark, base_dir, "reviews"))


def review_feed_page(spark, base_dir):
    return reviews.review_feed_page(read_table(spark, base_dir, "reviews"), DEFAULT_PAGE_SIZE)


def review_validation(spark, base_dir):
    """Flag submissions; accepted and quarantined rows are written to their own tables."""
    flags, accepted, quarantine = reviews.review_validation(read_table(spark, base_dir, "reviews"))
    target = scratch_path(spark, "review-validation")
    accepted.write.parquet(f"{target}/accepted.parquet")
    quarantine.write.parquet(f"{target}/quarantine.parquet")
    return spark.read.parquet(f"{target}/quarantine.parquet").select("review_id", "reasons")


def review_rating_summary(spark, base_dir):
    return reviews.review_rating_summary(read_table(spark, base_dir, "reviews"))


def review_late_arrivals(spark, base_dir):
    return reviews.review_late_arrivals(read_table(spark, base_dir, "reviews"),
                                        DEFAULT_LATE_THRESHOLD_US)


def review_double_submits(spark, base_dir):
    """Reviews sent again within a minute; the others are written to a new folder."""
    reviews = read_table(spark, base_dir, "reviews")
    target = scratch_path(spark, "double-submits")
    double_submits.review_double_submits(reviews).write.parquet(f"{target}/listed.parquet")
    listed = spark.read.parquet(f"{target}/listed.parquet")
    once_by_repeats(reviews, "review_id").join(listed, "review_id", "left_anti").write.parquet(
        f"{target}/reviews.parquet")
    return listed


# Reports.
def user_activity_summary(spark, base_dir):
    return reports.user_activity_summary(_forum(spark, base_dir))


def question_engagement(spark, base_dir):
    return reports.question_engagement(_forum(spark, base_dir))


def unanswered_questions(spark, base_dir):
    return reports.unanswered_questions(_forum(spark, base_dir))


# Likes and follows between members.
def self_likes(spark, base_dir):
    return social.self_likes(_forum(spark, base_dir))


def mutual_likes(spark, base_dir):
    return social.mutual_likes(_forum(spark, base_dir))


def follow_reply_counts(spark, base_dir):
    return social.follow_reply_counts(_forum(spark, base_dir))


def co_liked_questions(spark, base_dir):
    return cooccurrence.co_liked_questions(_forum(spark, base_dir))


def questions_with_shared_likers(spark, base_dir):
    return shared_likers.shared_likers(read_table(spark, base_dir, "question_likes"))


def question_topics(spark, base_dir):
    return topics.question_topics(read_table(spark, base_dir, "topic_likes"))


# Search.
def question_search_index(spark, base_dir):
    """The word index of all questions, stored for lookups of single words."""
    return search.write_index(search.search_index(_forum(spark, base_dir)), scratch_path(spark, "search-index"))


def question_draft_matches(spark, base_dir):
    """The stored questions most relevant to each question draft's title."""
    total = read_table(spark, base_dir, "questions").select("id").distinct().count()
    return search.rank_matches(question_search_index(spark, base_dir), total,
                               read_table(spark, base_dir, "question_drafts"), DEFAULT_TOP_N)


def draft_author_repairs(spark, base_dir):
    """For draft authors that no member is called exactly, the member most likely meant."""
    return name_repairs.draft_author_repairs(
        *(read_table(spark, base_dir, t) for t in ("users", "question_drafts", "reply_drafts")))


# Threads and member graphs.
def reply_depth(spark, base_dir):
    return threads.reply_depth(_forum(spark, base_dir))


def reply_descendants(spark, base_dir):
    return threads.reply_descendants(_forum(spark, base_dir))


def thread_depth_histogram(spark, base_dir):
    return threads.thread_depth_histogram(_forum(spark, base_dir))


def thread_sizes(spark, base_dir):
    return threads.thread_sizes(_forum(spark, base_dir))


def reply_cycles(spark, base_dir):
    return threads.reply_cycles(_forum(spark, base_dir))


def question_thread_export(spark, base_dir):
    return threads.question_thread_export(_forum(spark, base_dir))


def user_reply_components(spark, base_dir):
    return graphs.user_reply_components(_forum(spark, base_dir))


def user_reply_cores(spark, base_dir):
    return cores.user_reply_cores(_forum(spark, base_dir))


def user_influence_rank(spark, base_dir):
    return graphs.user_influence_rank(_forum(spark, base_dir))


# Approximate answers.
def approx_distinct_likers(spark, base_dir):
    return sketches.approx_distinct_likers(_forum(spark, base_dir))


def approx_heavy_questions(spark, base_dir):
    return sketches.approx_heavy_questions(_forum(spark, base_dir))


def approx_like_count_quantiles(spark, base_dir):
    return sketches.approx_like_count_quantiles(_forum(spark, base_dir))


def near_duplicate_questions(spark, base_dir):
    return similarity.near_duplicate_questions(_forum(spark, base_dir))


def question_recommendations(spark, base_dir):
    return recommendations.question_recommendations(_forum(spark, base_dir))


def like_counts_merge(spark, base_dir):
    return count_merge.like_counts_merge(spark, read_table(spark, base_dir, "question_likes"),
                                         read_table(spark, base_dir, "edge_drafts"),
                                         scratch_path(spark, "like-count-table"))


# Learned models: the trained pipeline is saved under the checkpoint root.
def review_rating_model(spark, base_dir):
    return rating_model.review_rating_model(read_table(spark, base_dir, "reviews"),
                                          scratch_path(spark, "rating-model"))


# Streams: each run gets a fresh output and checkpoint folder.
def review_card_stream(spark, base_dir):
    return stream_reviews.review_card_stream(spark, base_dir, scratch_path(spark, "cards"))


def review_dedup_stream(spark, base_dir):
    return stream_reviews.review_dedup_stream(spark, base_dir, scratch_path(spark, "dedup"))


def review_daily_stream(spark, base_dir):
    return stream_reviews.review_daily_stream(spark, base_dir, scratch_path(spark, "daily"))


def review_expertise_drift(spark, base_dir):
    return stream_reviews.review_expertise_drift(spark, base_dir, scratch_path(spark, "expertise"))


def approx_daily_reviewers(spark, base_dir):
    return stream_reviews.approx_daily_reviewers(spark, base_dir,
                                                 scratch_path(spark, "reviewers"))


def like_count_stream(spark, base_dir):
    return stream_counts.like_count_stream(spark, base_dir, scratch_path(spark, "like-counts"))


def follow_count_stream(spark, base_dir):
    return stream_counts.follow_count_stream(spark, base_dir,
                                             scratch_path(spark, "follow-counts"))


def most_liked_stream(spark, base_dir):
    return stream_counts.most_liked_stream(spark, base_dir, scratch_path(spark, "board"),
                                           DEFAULT_TOP_N)


def follow_notifications(spark, base_dir):
    return notifications.follow_notifications(spark, base_dir, scratch_path(spark, "notifications"))
