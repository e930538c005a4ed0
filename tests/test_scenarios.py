"""Golden cases on a four-account network built here (names and texts are made up for the test)."""

import datetime
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from agora.operators import accounts, counters, friends, likes, posts, reports, search, views
from agora.sources.schemas import LOGS, TABLES
from agora.sources.tables import (
    IncompleteSnapshot,
    SchemaMismatch,
    Tables,
    join_path,
    load_tables,
    read_snapshot,
    snapshot_counts,
    write_snapshot,
)

T0 = datetime.datetime(2026, 1, 1, 9, 0, 0)
NOW = datetime.datetime(2026, 2, 1, 12, 0, 0)


@pytest.fixture
def seed(spark):
    users = [(i + 1, name, f"digest-of-{name}", f"{name}@mail.test", T0)
             for i, name in enumerate(["linh", "khoa", "mai", "tuan"])]
    post_rows = [(1, 2, "Cà phê sáng bên hồ, gió mát", 1, 0, T0), (2, 4, "Ghi chú về chỉ mục và trigger", 1, 2, T0),
                 (3, 4, "Ảnh hoàng hôn trên biển", 2, 1, T0), (4, 1, "Transaction đầu tiên của mình", 0, 0, T0)]
    like_rows = [(1, 1, 3, T0), (2, 3, 2, T0), (3, 2, 3, T0), (4, 3, 1, T0)]
    comment_rows = [(1, 2, 1, "Gửi mình với", T0), (2, 2, 3, "Dễ hiểu ghê", T0), (3, 3, 2, "Chụp ở đâu vậy?", T0)]
    friend_rows = [(1, 3, 1, "accepted", T0), (2, 2, 4, "pending", T0), (3, 4, 3, "pending", T0)]
    return Tables(
        users=spark.createDataFrame(users, TABLES["users"]),
        posts=spark.createDataFrame(post_rows, TABLES["posts"]),
        comments=spark.createDataFrame(comment_rows, TABLES["comments"]),
        likes=spark.createDataFrame(like_rows, TABLES["likes"]),
        friends=spark.createDataFrame(friend_rows, TABLES["friends"]),
        post_logs=spark.createDataFrame([], TABLES["post_logs"]))


def log(spark, name, rows):
    return spark.createDataFrame(rows, LOGS[name])


def outcomes(result, *cols):
    return [tuple(r[c] for c in cols) for r in result.outcomes.orderBy("seq").collect()]


def test_profile_view_hides_password(seed):
    df = views.user_info(seed.users)
    assert df.columns == ["user_id", "username", "email", "created_at"]
    assert df.count() == 4


def test_stored_counters(seed):
    got = sorted((r.post_id, r.like_count, r.comment_count) for r in views.post_engagement(seed.posts).collect())
    assert got == [(1, 1, 0), (2, 1, 2), (3, 2, 1), (4, 0, 0)]


def test_register_and_report(spark, seed):
    req = log(spark, "signup_requests", [(1, "ngoc", "p", "ngoc@mail.test", NOW),
                                         (2, "linh", "p", "other@mail.test", NOW)])
    r = accounts.register_users(seed, req)
    assert outcomes(r, "outcome", "user_id") == [("ok", 5), ("username_taken", None)]
    t = r.tables
    report = reports.user_activity_report(t.users, t.posts, t.likes, t.comments)
    rows = [(x.user_id, x.total_posts, x.total_likes, x.total_comments) for x in report.collect()]
    assert rows == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 0, 2, 1), (4, 2, 0, 0), (5, 0, 0, 0)]


@pytest.mark.parametrize("requests,want", [
    ([("LÍNH", "new@else.test")], ["username_taken"]),
    ([("Li\u0301nh ", "new@else.test")], ["username_taken"]),              # decomposed accent, trailing space
    ([(" linh", "new@else.test")], ["ok"]),                                # a leading space counts
    ([("zoe", "KHOA@mail.test")], ["email_taken"]),
    ([("linh", "khoa@mail.test")], ["username_taken"]),
    ([("a", "x@e.com"), ("a", "y@e.com"), ("b", "y@e.com")], ["ok", "username_taken", "ok"]),
    ([("a", "x@e.com"), ("b", "x@e.com"), ("b", "y@e.com")], ["ok", "email_taken", "ok"]),
    ([("n" * 51, "long@e.com"), ("zed", None), (None, "khoa@mail.test")], ["too_long", "null_value", "email_taken"]),
    ([("Đức", "duc@e.com"), ("duc", "duc2@e.com"), ("strasse", "s@e.com"), ("STRAẞE", "s2@e.com")],
     ["ok", "username_taken", "ok", "username_taken"]),
    ([("æon", "1@e.com"), ("aeon", "2@e.com"), ("x²", "3@e.com"), ("x2", "4@e.com")], ["ok"] * 4),  # only look alike
])
def test_registration_rules(spark, seed, requests, want):
    rows = [(i + 1, n, "p", e, NOW) for i, (n, e) in enumerate(requests)]
    rows.append(rows[0])  # a redelivered copy of the first request
    r = accounts.register_users(seed, log(spark, "signup_requests", rows))
    assert [o for (o,) in outcomes(r, "outcome")] == want
    ids = [u for (o, u) in outcomes(r, "outcome", "user_id") if o == "ok"]
    assert ids == list(range(5, 5 + len(ids)))


@pytest.mark.parametrize("start,deltas,want", [(0, [-1, 1], 1), (0, [1, -1], 0), (2, [-1, -1, -1, 1], 1),
                                               (1, [], 1), (0, [-1, -1, 1, 1, -1], 1)])
def test_counter_floor(spark, seed, start, deltas, want):
    posts_df = seed.posts.withColumn("like_count", F.lit(start).cast("long"))
    changes = log(spark, "counter_changes", [(i + 1, 2, "like", d, NOW) for i, d in enumerate(deltas)]
                  + [(99, 2, "LIKE", -5, NOW), (100, 42, "like", 1, NOW)])
    for bucket_rows in (1, 2, 1000):
        got = counters.apply_counter_changes(posts_df, changes, rows_per_bucket=bucket_rows)
        assert got.where("post_id = 2").first().like_count == want


def test_like_twice_and_unlike_missing(spark, seed):
    req = log(spark, "like_requests", [(1, "insert", 2, 3, NOW), (2, "delete", 2, 1, NOW), (3, "upsert", 2, 2, NOW),
                                       (4, "insert", None, 2, NOW), (5, "insert", 2, 99, NOW)])
    r = likes.apply_like_requests(seed, req)
    assert outcomes(r, "outcome") == [("duplicate_key",), ("no_match",), ("invalid_op",), ("null_value",),
                                      ("missing_parent",)]
    got = sorted((x.post_id, x.like_count) for x in r.tables.posts.collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 0)]


def test_like_unlike_like_again(spark, seed):
    req = log(spark, "like_requests", [(1, "delete", 3, 1, NOW), (2, "insert", 3, 1, NOW), (3, "insert", 3, 1, NOW),
                                       (4, "delete", 3, 1, NOW), (5, "delete", 3, 1, NOW), (6, "insert", 3, 1, NOW)])
    r = likes.apply_like_requests(seed, req)
    assert outcomes(r, "outcome", "like_id") == [("ok", None), ("ok", 5), ("duplicate_key", None), ("ok", None),
                                                 ("no_match", None), ("ok", 6)]
    assert r.tables.posts.where("post_id = 1").first().like_count == 1
    assert sorted(x.like_id for x in r.tables.likes.where("post_id = 1").collect()) == [6]


def test_friend_requests(spark, seed):
    r = friends.request_friendships(seed, log(spark, "friend_requests", [(1, 1, 1, "pending", NOW),
                                                                         (2, 1, 3, "pending", NOW),
                                                                         (3, 4, 2, "pending", NOW)]))
    assert outcomes(r, "outcome") == [("self_request",), ("duplicate_pair",), ("duplicate_pair",)]
    assert r.tables.friends.where("friendship_id = 3").first().status == "pending"

    t = accounts.register_users(seed, log(spark, "signup_requests", [(1, "ngoc", "p", "n@e.com", NOW)])).tables
    r = friends.request_friendships(t, log(spark, "friend_requests", [(1, 5, 1, "blocked", NOW),
                                                                      (2, 1, 5, "Pending  ", NOW),
                                                                      (3, 5, 1, "blocked", NOW),
                                                                      (4, 5, 2, " pending", NOW),
                                                                      (5, 5, 2, None, NOW),
                                                                      (6, 5, 77, "accepted", NOW)]))
    assert outcomes(r, "outcome", "friendship_id") == [
        ("invalid_status", None), ("ok", 4), ("duplicate_pair", None), ("invalid_status", None),
        ("null_value", None), ("missing_parent", None)]
    new = r.tables.friends.where("friendship_id = 4").first()
    assert (new.user_id, new.friend_id, new.status) == (1, 5, "Pending  ")


def test_erase_user(spark, seed):
    r = accounts.erase_users(seed, log(spark, "erase_requests", [(1, 4, NOW), (2, 4, NOW), (3, 99, NOW),
                                                                 (4, None, NOW)]))
    assert outcomes(r, "outcome", "posts_removed", "likes_removed", "comments_removed", "friendships_removed") == [
        ("ok", 2, 3, 3, 2), ("user_not_found", 0, 0, 0, 0), ("user_not_found", 0, 0, 0, 0),
        ("null_value", 0, 0, 0, 0)]
    t = r.tables
    assert sorted(x.user_id for x in t.users.collect()) == [1, 2, 3]
    assert [x.like_id for x in t.likes.collect()] == [4]
    assert [x.comment_id for x in t.comments.collect()] == []
    assert [x.friendship_id for x in t.friends.collect()] == [1]
    assert sorted((x.post_id, x.like_count, x.comment_count) for x in t.posts.collect()) == [(1, 1, 0), (4, 0, 0)]
    logs_ = [(x.log_id, x.post_id, x.deleted_at) for x in t.post_logs.orderBy("log_id").collect()]
    assert logs_ == [(1, 2, NOW), (2, 3, NOW)]


def test_erase_two_users_credits_shared_rows_once(spark, seed):
    r = accounts.erase_users(seed, log(spark, "erase_requests", [(5, 3, NOW), (9, 4, NOW)]))
    assert outcomes(r, "outcome", "posts_removed", "likes_removed", "comments_removed", "friendships_removed") == [
        ("ok", 0, 2, 1, 2), ("ok", 2, 2, 2, 1)]
    assert [(x.log_id, x.post_id) for x in r.tables.post_logs.orderBy("log_id").collect()] == [(1, 2), (2, 3)]


def test_delete_post_with_children_is_refused(spark, seed):
    r = posts.delete_posts(seed, log(spark, "post_requests", [(1, "delete", 1, None, None, NOW)]))
    assert outcomes(r, "outcome", "log_id") == [("has_children", None)]
    assert r.tables.post_logs.count() == 0


def test_add_post_then_delete_it(spark, seed):
    rows = [(1, "insert", None, 2, "Bài mới về index", NOW), (2, "insert", None, 77, "x", NOW),
            (3, "insert", None, 2, None, NOW), (4, "insert", None, 2, "", NOW)]
    r = posts.add_posts(seed, log(spark, "post_requests", rows))
    assert outcomes(r, "outcome", "post_id") == [("ok", 5), ("missing_parent", None), ("null_value", None), ("ok", 6)]
    r2 = posts.delete_posts(r.tables, log(spark, "post_requests", [(5, "delete", 5, None, None, NOW),
                                                                   (6, "delete", 5, None, None, NOW)]))
    assert outcomes(r2, "outcome", "log_id") == [("ok", 1), ("no_match", None)]


def test_search(spark, seed):
    ids = lambda df: sorted(r.post_id for r in df.collect())
    assert ids(search.search_posts(seed.posts)) == [2, 4]
    assert ids(search.search_posts(seed.posts, ["TRIGGER"])) == [2]
    assert ids(search.search_posts(seed.posts, ["trig"])) == []
    assert ids(search.search_posts(seed.posts, ["the"])) == []
    index = search.build_term_index(seed.posts)
    assert ids(search.search_posts(seed.posts, ["Trigger", "transaction"], index=index)) == [2, 4]
    assert ids(search.search_posts(seed.posts, ["hoang hon"])) == [3]
    assert ids(search.search_posts_boolean(seed.posts, all_of=["chi muc"], any_of=[], none_of=[])) == [2]
    assert ids(search.search_posts_boolean(seed.posts, all_of=["tr*"], any_of=[], none_of=["trigger"])) == [3, 4]
    assert ids(search.search_posts_boolean(seed.posts, all_of=[], any_of=["biển", "gió"], none_of=[])) == [1, 3]
    assert ids(search.search_posts_boolean(seed.posts, all_of=["the"], any_of=[], none_of=[])) == []
    positions = {(r.term, r.post_id): r.positions for r in index.collect()}
    assert positions[("trigger", 2)] == [6]
    assert ("ve", 2) not in positions  # under three characters


def test_composed_and_decomposed_words_are_one_term(spark):
    texts = ["ガイド", unicodedata.normalize("NFD", "ガイド"), "Việt Nam", unicodedata.normalize("NFD", "Việt Nam")]
    df = spark.createDataFrame([(i, 1, t, 0, 0, NOW) for i, t in enumerate(texts)], TABLES["posts"])
    terms = {}
    for r in search.build_term_index(df).collect():
        terms.setdefault(r.post_id, set()).add(r.term)
    assert terms[0] == terms[1] and terms[2] == terms[3] == {"viet", "nam"}


def test_snapshot_round_trip_and_refusal(spark, seed, tmp_path):
    target = str(tmp_path / "snap")
    counts = write_snapshot(seed, target)
    assert counts == {"users": 4, "posts": 4, "comments": 3, "likes": 4, "friends": 3, "post_logs": 0}
    assert snapshot_counts(spark, target) == counts
    back = read_snapshot(spark, target)
    for name, df in seed.items():
        assert sorted(back.__getattribute__(name).collect()) == sorted(df.collect())
        assert back.__getattribute__(name).schema == TABLES[name]
    assert load_tables(spark, target).users.count() == 4
    os.remove(join_path(target, "_SNAPSHOT_COMPLETE"))
    with pytest.raises(IncompleteSnapshot):
        load_tables(spark, target)


def test_schema_mismatch_is_refused(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "x")], "user_id int, username string").write.parquet(join_path(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder)
