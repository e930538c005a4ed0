"""Each stream, split into micro-batches and restarted from its checkpoint, equals its batch form."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from agora.operators import accounts, comments, counters, friends, likes, posts, reports, search
from agora.sources.tables import load_tables, read_log, with_new_log
from agora.streaming import jobs as streams

SOURCE = "sf0.01"
TABLES = ["users", "posts", "comments", "likes", "friends"]


def split_folder(src, streamed, parts, first):
    """A copy of ``src`` whose ``streamed`` tables are folders of ``parts`` files; only the first
    ``first`` files are present.  Returns (folder, add_rest) where add_rest adds the others."""
    dest = tempfile.mkdtemp(prefix="agora-split-")
    for name in TABLES + ["signup_requests", "post_requests", "like_requests", "comment_requests",
                          "friend_requests", "counter_changes", "erase_requests"]:
        if name not in streamed:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    chunks = {}
    for name in streamed:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        size = -(-table.num_rows // parts)
        chunks[name] = [table.slice(i * size, size) for i in range(parts)]
        os.makedirs(os.path.join(dest, f"{name}.parquet"))
    stamp = [time.time() - 1000]

    def write(lo, hi):
        for i in reversed(range(lo, hi)):  # parallel writers don't finish in the order of seq
            for name in streamed:
                target = os.path.join(dest, f"{name}.parquet", f"part-{i:03d}.parquet")
                pq.write_table(chunks[name][i], target)
                stamp[0] += 10
                os.utime(target, (stamp[0], stamp[0]))

    write(0, first)
    return dest, lambda: write(first, parts)


def redeliver(folder, name):
    """The first file of a streamed table arrives once more under another name."""
    parts = os.path.join(folder, f"{name}.parquet")
    shutil.copy(os.path.join(parts, "part-000.parquet"), os.path.join(parts, "again.parquet"))


def rows(df, key, cols):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in df.collect()}


def run_twice(spark, job, log, parts=4, first=2, **kw):
    src = data_dir(SOURCE)
    folder, add_rest = split_folder(src, [log] if isinstance(log, str) else log, parts, first)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "streams", job.__name__ + str(time.time()))
    job(spark, folder, out=out, **kw)
    add_rest()
    for name in [log] if isinstance(log, str) else log:
        redeliver(folder, name)
    return job(spark, folder, out=out, **kw)


@pytest.mark.parametrize("job,log,batch,cols", [
    (streams.stream_friend_requests, "friend_requests", friends.request_friendships, ["outcome", "friendship_id"]),
    (streams.stream_user_registrations, "signup_requests", accounts.register_users, ["outcome", "user_id"]),
    (streams.stream_like_requests, "like_requests", likes.apply_like_requests, ["op", "outcome", "like_id"]),
    (streams.stream_comment_requests, "comment_requests", comments.apply_comment_requests,
     ["op", "outcome", "comment_id"]),
    (streams.stream_erase_requests, "erase_requests", accounts.erase_users,
     ["outcome", "posts_removed", "likes_removed", "comments_removed", "friendships_removed"]),
])
def test_request_streams_equal_batch(spark, job, log, batch, cols):
    src = data_dir(SOURCE)
    got = run_twice(spark, job, log)
    want = batch(load_tables(spark, src), read_log(spark, src, log)).outcomes
    assert rows(got, ["seq"], cols) == rows(want, ["seq"], cols)


def test_post_audit_stream(spark):
    src = data_dir(SOURCE)
    got = run_twice(spark, streams.stream_post_audit, "post_requests")
    want = posts.delete_posts(with_new_log(load_tables(spark, src)), read_log(spark, src, "post_requests")).tables.post_logs
    cols = ["post_id", "post_content", "deleted_at"]
    assert rows(got, ["log_id"], cols) == rows(want, ["log_id"], cols)


def test_engagement_counter_stream(spark):
    src = data_dir(SOURCE)
    got = run_twice(spark, streams.stream_engagement_counters, "counter_changes")
    t = load_tables(spark, src)
    changes = read_log(spark, src, "counter_changes")
    touched = changes.where(F.col("kind").isin("like", "comment")).select("post_id").distinct()
    want = counters.apply_counter_changes(t.posts, changes).join(touched, "post_id", "left_semi")
    assert rows(got, ["post_id"], ["like_count", "comment_count"]) == \
        rows(want, ["post_id"], ["like_count", "comment_count"])


def test_user_activity_stream(spark):
    src = data_dir(SOURCE)
    got = run_twice(spark, streams.stream_user_activity, ["posts", "likes", "comments"], parts=3, first=1)
    t = load_tables(spark, src)
    want = reports.user_activity_report(t.users, t.posts, t.likes, t.comments)
    cols = ["username", "email", "total_posts", "total_likes", "total_comments"]
    assert rows(got, ["user_id"], cols) == rows(want, ["user_id"], cols)


def test_post_index_stream(spark):
    src = data_dir(SOURCE)
    got = run_twice(spark, streams.stream_post_index, "posts", parts=3, first=1)
    want = search.build_term_index(load_tables(spark, src).posts)
    assert rows(got, ["term", "post_id"], ["positions"]) == rows(want, ["term", "post_id"], ["positions"])


def test_late_request_stops_the_stream(spark):
    folder, add_rest = split_folder(data_dir("sf0.001"), ["friend_requests"], 3, 2)
    parts = os.path.join(folder, "friend_requests.parquet")
    held_back = tempfile.mkdtemp(prefix="agora-late-")
    shutil.move(os.path.join(parts, "part-000.parquet"), held_back)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "streams", "late" + str(time.time()))
    streams.stream_friend_requests(spark, folder, out=out)
    shutil.move(os.path.join(held_back, "part-000.parquet"), parts)
    with pytest.raises(StreamingQueryException, match="arrived after request"):
        streams.stream_friend_requests(spark, folder, out=out)


@pytest.mark.parametrize("job,names,written,key", [
    (streams.stream_user_activity, ["posts", "likes", "comments"], "updates", ["user_id"]),
    (streams.stream_post_index, ["posts"], "index", ["term", "post_id"]),
])
def test_files_that_have_arrived_share_a_micro_batch(spark, job, names, written, key):
    folder, _ = split_folder(data_dir("sf0.001"), names, 3, 3)
    out = tempfile.mkdtemp(prefix="agora-batches-")
    together = job(spark, folder, out=os.path.join(out, "together"))
    one_by_one = job(spark, folder, out=os.path.join(out, "one_by_one"), files_per_trigger=1)
    assert len(os.listdir(os.path.join(out, "together", written))) == 1
    assert len(os.listdir(os.path.join(out, "one_by_one", written))) == 3
    assert rows(together, key, together.columns) == rows(one_by_one, key, together.columns)
