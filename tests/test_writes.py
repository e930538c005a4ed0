"""Write operators against the row-at-a-time model, on the scaled tables and on the odd tables."""

import os

import model
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from agora.operators import accounts, comments, counters, friends, likes, posts
from agora.sources.tables import load_tables, read_log, with_new_log

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in rows(df)}


def model_by_seq(out, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in out}


def folder(name):
    if name == "odd":
        return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    return data_dir(name)


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, spark):
    path = folder(request.param)
    return path, with_new_log(load_tables(spark, path))


@pytest.mark.parametrize("bucket_rows", [2_000_000, 37])
def test_apply_like_requests(spark, data, bucket_rows):
    path, t = data
    req = read_log(spark, path, "like_requests")
    r = likes.apply_like_log(t, req, rows_per_bucket=bucket_rows)
    want, counts, pairs = model.like_log(rows(t.users), rows(t.posts), rows(t.likes), rows(req))
    cols = ["op", "outcome", "like_id", "removed"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)
    got_counts = {x["post_id"]: x["like_count"] for x in rows(r.tables.posts)}
    assert got_counts == counts
    got_pairs = {}
    for x in rows(r.tables.likes.where(F.col("user_id").isNotNull())):
        got_pairs.setdefault((x["user_id"], x["post_id"]), []).append(x["like_id"])
    assert {k: sorted(v) for k, v in got_pairs.items()} == {k: sorted(v) for k, v in pairs.items() if v}


def test_add_and_remove_likes(spark, data):
    path, t = data
    req = read_log(spark, path, "like_requests")
    for op, fn, cols in (("insert", likes.add_likes, ["outcome", "like_id"]),
                         ("delete", likes.remove_likes, ["outcome", "removed"])):
        sub = req.where(F.col("op") == op)
        want, counts, _ = model.like_log(rows(t.users), rows(t.posts), rows(t.likes), rows(sub))
        r = fn(t, sub)
        assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)
        assert {x["post_id"]: x["like_count"] for x in rows(r.tables.posts)} == counts


@pytest.mark.parametrize("bucket_rows", [2_000_000, 23])
def test_apply_comment_requests(spark, data, bucket_rows):
    path, t = data
    req = read_log(spark, path, "comment_requests")
    r = comments.apply_comment_log(t, req, rows_per_bucket=bucket_rows)
    want, counts, live = model.comment_log(rows(t.users), rows(t.posts), rows(t.comments), rows(req))
    cols = ["op", "outcome", "comment_id", "post_id"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)
    assert {x["post_id"]: x["comment_count"] for x in rows(r.tables.posts)} == counts
    assert {x["comment_id"]: x["post_id"] for x in rows(r.tables.comments)} == live


@pytest.mark.parametrize("bucket_rows", [2_000_000, 41])
def test_apply_counter_changes(spark, data, bucket_rows):
    path, t = data
    ch = read_log(spark, path, "counter_changes")
    got = counters.apply_counter_changes(t.posts, ch, rows_per_bucket=bucket_rows)
    want = model.counter_changes(rows(t.posts), rows(ch))
    for x in rows(got):
        assert x["like_count"] == want[(x["post_id"], "like")]
        assert x["comment_count"] == want[(x["post_id"], "comment")]


def test_request_friendships(spark, data):
    path, t = data
    req = read_log(spark, path, "friend_requests")
    r = friends.request_friendships(t, req)
    want = model.friend_requests(rows(t.users), rows(t.friends), rows(req))
    cols = ["outcome", "friendship_id"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)


def test_register_users(spark, data):
    path, t = data
    req = read_log(spark, path, "signup_requests")
    r = accounts.register_users(t, req)
    want = model.register(rows(t.users), rows(req))
    cols = ["outcome", "user_id"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)


def test_erase_users(spark, data):
    path, t = data
    req = read_log(spark, path, "erase_requests")
    r = accounts.erase_users(t, req)
    want, post_rows, logs, like_rows, comment_rows, friend_rows = model.erase(
        rows(t.users), rows(t.posts), rows(t.comments), rows(t.likes), rows(t.friends), rows(req))
    cols = ["outcome", "posts_removed", "likes_removed", "comments_removed", "friendships_removed"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)
    got_posts = {x["post_id"]: (x["like_count"], x["comment_count"]) for x in rows(r.tables.posts)}
    assert got_posts == {k: (p["like_count"], p["comment_count"]) for k, p in post_rows.items()}
    assert sorted(rows(r.tables.post_logs), key=lambda x: x["log_id"]) == logs
    assert {x["like_id"] for x in rows(r.tables.likes)} == set(like_rows)
    assert {x["comment_id"] for x in rows(r.tables.comments)} == set(comment_rows)
    assert {x["friendship_id"] for x in rows(r.tables.friends)} == set(friend_rows)


def test_delete_posts(spark, data):
    path, t = data
    req = read_log(spark, path, "post_requests").where(F.col("op") == "delete")
    r = posts.delete_posts(t, req)
    want, logs = model.delete_posts(rows(t.posts), rows(t.likes), rows(t.comments), rows(req))
    assert by_seq(r.outcomes, ["outcome", "log_id"]) == model_by_seq(want, ["outcome", "log_id"])
    assert sorted(rows(r.tables.post_logs), key=lambda x: x["log_id"]) == logs


def _contention_chain(spark, like, links):
    """Sign-ups where each request shares its username with the one before it or
    its email with the one before it, so each decision waits on the previous one
    (made-up accounts for the test)."""
    rows_ = []
    for i in range(links):
        name = f"chain-user-{(i + 1) // 2}"
        mail = f"chain-{i // 2}@example.test"
        rows_.append((i + 1, name, "pw", mail))
    df = spark.createDataFrame(rows_, "seq long, username string, password string, email string")
    return df.withColumn("ts", F.current_timestamp()).select(
        *[F.col(f.name).cast(f.dataType) for f in like.schema.fields])


def test_register_users_long_chain(spark):
    path = data_dir("sf0.001")
    t = load_tables(spark, path)
    req = _contention_chain(spark, read_log(spark, path, "signup_requests"), 9)
    r = accounts.register_users(t, req)
    want = model.register(rows(t.users), rows(req))
    cols = ["outcome", "user_id"]
    assert by_seq(r.outcomes, cols) == model_by_seq(want, cols)
