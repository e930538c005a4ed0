"""Ingestion of raw tables and logs against brute-force Python versions of the rules."""

import os

import model
import pytest
from conftest import data_dir

from agora.plans import ingest, jobs
from agora.sources.schemas import LOGS, PRIMARY_KEYS
from agora.sources.tables import load_tables, read_log


def folder(name):
    return data_dir(name) if name != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def rows(df):
    return [r.asDict() for r in df.collect()]


def brute_quarantine(t):
    out = {}
    users = rows(t.users)
    first_name, first_mail = {}, {}
    for u in sorted(users, key=lambda u: u["user_id"]):
        for key, firsts in (("username", first_name), ("email", first_mail)):
            if u[key] is not None:
                firsts.setdefault(model.account_key(u[key]), u["user_id"])

    def too_long_user(u):
        return any(u[c] is not None and len(u[c]) > n for c, n in (("username", 50), ("password", 255), ("email", 100)))

    good_users = set()
    for u in users:
        if too_long_user(u):
            reason = "too_long"
        elif any(v is None for v in u.values()):
            reason = "null_value"
        elif first_name[model.account_key(u["username"])] < u["user_id"] or \
                first_mail[model.account_key(u["email"])] < u["user_id"]:
            reason = "duplicate_key"
        else:
            reason = None
            good_users.add(u["user_id"])
        out[("users", u["user_id"])] = reason
    good_posts = set()
    for p in rows(t.posts):
        if p["content"] is not None and len(p["content"].encode()) > 65535:
            reason = "too_long"
        elif any(v is None for v in p.values()):
            reason = "null_value"
        elif p["user_id"] not in good_users:
            reason = "missing_parent"
        else:
            reason = None
            good_posts.add(p["post_id"])
        out[("posts", p["post_id"])] = reason
    for c in rows(t.comments):
        if c["content"] is not None and len(c["content"].encode()) > 65535:
            reason = "too_long"
        elif any(v is None for v in c.values()):
            reason = "null_value"
        elif c["user_id"] not in good_users or c["post_id"] not in good_posts:
            reason = "missing_parent"
        else:
            reason = None
        out[("comments", c["comment_id"])] = reason
    likes = rows(t.likes)
    first_like = {}
    for l in sorted(likes, key=lambda l: l["like_id"]):
        if l["user_id"] is not None and l["post_id"] is not None:
            first_like.setdefault((l["user_id"], l["post_id"]), l["like_id"])
    for l in likes:
        if any(v is None for v in l.values()):
            reason = "null_value"
        elif first_like[(l["user_id"], l["post_id"])] < l["like_id"]:
            reason = "duplicate_key"
        elif l["user_id"] not in good_users or l["post_id"] not in good_posts:
            reason = "missing_parent"
        else:
            reason = None
        out[("likes", l["like_id"])] = reason
    friends = rows(t.friends)
    first_pair = {}
    for f in sorted(friends, key=lambda f: f["friendship_id"]):
        if f["user_id"] is not None and f["friend_id"] is not None:
            first_pair.setdefault(frozenset((f["user_id"], f["friend_id"])), f["friendship_id"])
    for f in friends:
        if f["status"] is not None and len(f["status"]) > 20:
            reason = "too_long"
        elif any(v is None for v in f.values()):
            reason = "null_value"
        elif not model.valid_status(f["status"]):
            reason = "invalid_status"
        elif f["user_id"] == f["friend_id"]:
            reason = "self_request"
        elif first_pair[frozenset((f["user_id"], f["friend_id"]))] < f["friendship_id"]:
            reason = "duplicate_key"
        elif f["user_id"] not in good_users or f["friend_id"] not in good_users:
            reason = "missing_parent"
        else:
            reason = None
        out[("friends", f["friendship_id"])] = reason
    return {k: v for k, v in out.items() if v is not None}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, name):
    t = load_tables(spark, folder(name))
    kept, quarantine = ingest.quarantine_social_tables(t)
    got = {(r.table_name, r.row_id): r.reason for r in quarantine.collect()}
    assert got == brute_quarantine(t)
    for table, df in kept.items():
        total = getattr(t, table).count()
        assert df.count() + sum(1 for (tb, _) in got if tb == table) == total
        assert df.schema == getattr(t, table).schema
        key = PRIMARY_KEYS[table]
        assert not {r[key] for r in df.select(key).collect()} & {i for (tb, i) in got if tb == table}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_request_logs_split(spark, name):
    path = folder(name)
    for log_name in LOGS:
        raw = rows(read_log(spark, path, log_name))
        good, bad = ingest.split_log(log_name, read_log(spark, path, log_name))
        once = model.dedupe(raw)

        def faulty(r):
            if "op" in r:
                return r["op"] not in ("insert", "delete")
            if "kind" in r:
                return r["kind"] not in ("like", "comment") or r["delta"] not in (1, -1)
            return False

        assert sorted(r.seq for r in bad.collect()) == sorted(r["seq"] for r in once if faulty(r))
        assert sorted(r.seq for r in good.collect()) == sorted(r["seq"] for r in once if not faulty(r))


@pytest.fixture()
def written(spark, tmp_path):
    """The session with a work folder of its own, and a function that finds what a job wrote there."""
    spark.conf.set("agora.output.dir", str(tmp_path))
    yield lambda job, table: spark.read.parquet(str(next(tmp_path.glob(f"agora-output/{job}/*/_SNAPSHOT_COMPLETE")).parent / table))
    spark.conf.unset("agora.output.dir")


def test_ingestion_writes_what_it_keeps(spark, written):
    path = folder("odd")
    kept, quarantine = ingest.quarantine_social_tables(load_tables(spark, path))
    found = jobs.ingest_social_tables(spark, path)
    assert sorted(found.collect()) == sorted(quarantine.collect())
    for name, df in kept.items():
        assert sorted(map(repr, written("ingest_social_tables", name).collect())) == sorted(map(repr, df.collect()))
    for name, raw, requests, faulty in jobs.ingest_request_logs(spark, path).collect():
        good, bad = ingest.split_log(name, read_log(spark, path, name))
        assert (raw, requests, faulty) == (read_log(spark, path, name).count(), good.count() + bad.count(), bad.count())
        assert sorted(map(repr, written("ingest_request_logs", name).collect())) == sorted(map(repr, good.collect()))


def test_written_friendships_and_counters(spark, written):
    path = folder("odd")
    t = load_tables(spark, path)
    accepted = {r["friendship_id"] for r in jobs.accept_friendships(spark, path).collect()} - {None}
    before, after = ({r["friendship_id"]: r["status"] for r in df.collect()} for df in (t.friends, written("accept_friendships", "friends")))
    assert accepted and all(after[k] == "accepted" for k in accepted)
    assert all(after[k] == s or (after[k], s.rstrip().lower()) == ("accepted", "pending") for k, s in before.items())
    jobs.repair_engagement_counters(spark, path)
    true = {r["post_id"]: [0, 0] for r in t.posts.collect()}
    # A user likes a post once, however often the export repeats it.
    for k, df in enumerate((t.likes.dropDuplicates(["user_id", "post_id"]), t.comments)):
        for r in df.collect():
            if r["post_id"] in true:
                true[r["post_id"]][k] += 1
    assert {r["post_id"]: [r["like_count"], r["comment_count"]] for r in written("repair_engagement_counters", "posts").collect()} == true
