"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime
import os

import duckdb
import pytest
from conftest import data_dir

from agora.operators import checks, comments, counters, friends, posts, reports, search, views
from agora.plans import jobs

TABLES = ["users", "posts", "comments", "likes", "friends", "signup_requests", "post_requests",
          "like_requests", "comment_requests", "friend_requests", "counter_changes", "erase_requests", "accept_requests"]

CASES = [
    (jobs.user_activity_report, reports.USER_ACTIVITY_REPORT_SQL),
    (jobs.recount_engagement, reports.RECOUNT_ENGAGEMENT_SQL),
    (jobs.repair_engagement_counters, reports.REPAIRED_COUNTERS_SQL),
    (jobs.erase_impact, reports.ERASE_IMPACT_SQL),
    (jobs.user_info, views.USER_INFO_SQL),
    (jobs.post_engagement, views.POST_ENGAGEMENT_SQL),
    (jobs.find_users_by_username, views.USERS_BY_USERNAME_SQL),
    (jobs.find_users_by_email, views.USERS_BY_EMAIL_SQL),
    (jobs.find_users_by_id, views.USERS_BY_ID_SQL),
    (jobs.friendships_of, views.FRIENDSHIPS_OF_SQL),
    (jobs.hash_signup_passwords, views.HASHED_SIGNUPS_SQL),
    (jobs.check_required, checks.REQUIRED_VIOLATIONS_SQL),
    (jobs.check_lengths, checks.LENGTH_VIOLATIONS_SQL),
    (jobs.check_primary_keys, checks.REPEATED_PRIMARY_KEYS_SQL),
    (jobs.check_account_keys, checks.ACCOUNT_KEY_CLASHES_SQL),
    (jobs.check_like_pairs, checks.REPEATED_LIKE_PAIRS_SQL),
    (jobs.check_references, checks.MISSING_REFERENCES_SQL),
    (jobs.check_deletable, checks.BLOCKED_DELETIONS_SQL),
    (jobs.check_status, checks.INVALID_STATUS_SQL),
    (jobs.check_friend_pairs, checks.REFUSED_FRIEND_PAIRS_SQL),
    (jobs.apply_counter_changes, counters.COUNTERS_AFTER_CHANGES_SQL),
    (jobs.add_posts, posts.ADDED_POSTS_SQL),
    (jobs.delete_posts, posts.DELETED_POSTS_SQL),
    (jobs.request_friendships, friends.FRIEND_REQUEST_OUTCOMES_SQL),
    (jobs.accept_friendships, friends.ACCEPTED_FRIENDSHIPS_SQL),
    (jobs.friend_feed, friends.FRIEND_FEED_SQL),
    (jobs.user_retention, reports.USER_RETENTION_SQL),
    (jobs.add_comments, comments.ADDED_COMMENTS_SQL),
    (jobs.remove_comments, comments.REMOVED_COMMENTS_SQL),
    (jobs.build_term_index, search.TERM_INDEX_SQL),
    (jobs.search_posts, search.MATCHING_POSTS_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder) if folder != "odd" else os.path.join(os.path.dirname(data_dir("sf0.001")), "odd")
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, path).collect()), key=_key)
    assert got == duck(path, sql)
