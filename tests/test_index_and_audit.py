"""The stored index against a rebuild, the deletion report against plain Python, and jobs that chain others."""

import json
import unicodedata
from collections import Counter

import model
import pytest
from conftest import data_dir

from agora.operators import accounts, comments, likes, posts, search
from agora.plans import jobs, periods
from agora.sources import snapshots
from agora.sources.tables import load_tables, read_log, write_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def rows(df):
    return sorted(json.dumps(r.asDict(), default=str, sort_keys=True) for r in df.collect())


def posts_after(spark, folder):
    t, requests = load_tables(spark, folder), read_log(spark, folder, "post_requests")
    return posts.delete_posts(t, requests).tables.posts.unionByName(posts.add_posts(t, requests).changes["posts"].added)


def test_updated_index_equals_a_rebuild(spark, folder):
    assert rows(jobs.update_term_index(spark, folder)) == rows(search.build_term_index(posts_after(spark, folder)))


def test_searches_find_what_the_text_search_finds(spark, folder):
    after = posts_after(spark, folder)
    found = jobs.search_stored_index(spark, folder, ["Trigger Transaction", "TRÍGGER trigger", "the of"]).collect()
    assert {r["post_id"] for r in found if r["search"] == "Trigger Transaction"} == {
        r["post_id"] for r in search.search_posts(after).collect()}
    plain = lambda text: "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    one = {r["post_id"]: (r["matched_terms"], r["hits"]) for r in found if r["search"] != "Trigger Transaction"}
    texts = {r["post_id"]: plain(r["content"] or "").replace("_", "x") for r in after.collect()}
    import re
    hits = {k: re.findall(r"\w+", t).count("trigger") for k, t in texts.items()}
    assert one == {k: (1, n) for k, n in hits.items() if n}


def test_deletion_report(spark, folder):
    t = load_tables(spark, folder)
    deletes, erasures = read_log(spark, folder, "post_requests"), read_log(spark, folder, "erase_requests")
    deleted = posts.delete_posts(t, deletes)
    erased = accounts.erase_users(deleted.tables, erasures)
    author = {r["post_id"]: r["user_id"] for r in t.posts.collect()}
    ok = lambda r: {x["seq"] for x in r.outcomes.collect() if x["outcome"] == "ok"}
    by_post = {r["post_id"]: r["seq"] for r in deletes.collect() if r["seq"] in ok(deleted)}
    by_user = {r["user_id"]: r["seq"] for r in erasures.collect() if r["seq"] in ok(erased)}
    old = {r["log_id"] for r in t.post_logs.collect()}
    requested = {r["log_id"] for r in deleted.tables.post_logs.collect()} - old
    expected = {}
    for r in erased.tables.post_logs.collect():
        who = author.get(r["post_id"])
        cause = None if r["log_id"] in old else "request" if r["log_id"] in requested else "erasure"
        seq = {None: None, "request": by_post.get(r["post_id"]), "erasure": by_user.get(who)}[cause]
        expected[r["log_id"]] = [who, r["post_id"], r["deleted_at"], cause, seq]
    authors = [e[0] for e in expected.values()]
    report = jobs.post_log_report(spark, folder).collect()
    assert len(report) == len(expected)
    assert {r["log_id"]: list(r)[1:6] for r in report} == expected
    assert all(r["author_total"] == (authors.count(r["user_id"]) if r["user_id"] is not None else None) for r in report)


def test_daily_counters_equal_those_of_each_log(spark, folder):
    t = load_tables(spark, folder)
    liked = likes.apply_like_requests(t, read_log(spark, folder, "like_requests")).tables.posts
    said = comments.apply_comment_requests(t, read_log(spark, folder, "comment_requests")).tables.posts
    expected = liked.select("post_id", "like_count").join(said.select("post_id", "comment_count"), "post_id")
    assert rows(jobs.daily_engagement_update(spark, folder)) == rows(expected)


def test_loaded_and_written_counts(spark, folder):
    expected = {name: df.count() for name, df in load_tables(spark, folder).items()}
    assert {r[0]: r[1] for r in jobs.load_tables_report(spark, folder).collect()} == expected
    assert {r[0]: r[1] for r in jobs.write_tables(spark, folder).collect()} == expected


def test_all_logs_in_turn_give_the_next_snapshot(spark, tmp_path):
    folder = data_dir("sf0.001")
    t, expected = snapshots.read_snapshot_tables(spark, snapshots.exported(spark, folder, deleted_posts=True)), []

    def count(log_name, job, outcomes):
        expected.extend((log_name, job, outcome, n) for outcome, n in Counter(outcomes).items())

    for k, (log_name, step) in enumerate(periods.STEPS[:-1]):
        r = step(t, read_log(spark, folder, log_name))
        t = r.tables.replace(**{name: write_table(getattr(r.tables, name), str(tmp_path / f"{k}-{name}"))
                                for name in r.changed})
        count(log_name, step.__name__, [x["outcome"] for x in r.outcomes.collect()])
    plain = lambda df: [x.asDict() for x in df.collect()]
    erased, left, logged, *rest = model.erase(*map(plain, (
        t.users, t.posts, t.comments, t.likes, t.friends, read_log(spark, folder, "erase_requests"))))
    count("erase_requests", "erase_users", [x["outcome"] for x in erased])

    store = str(tmp_path / "store")
    summary = periods.apply_all_requests(spark, folder, store).collect()
    assert sorted(map(tuple, summary)) == sorted(expected)
    after = snapshots.read_snapshot_tables(spark, snapshots.current(spark, store)[1])
    assert {x["post_id"]: (x["like_count"], x["comment_count"]) for x in after.posts.collect()} == {
        k: (x["like_count"], x["comment_count"]) for k, x in left.items()}
    for df, key, ids in zip((after.likes, after.comments, after.friends), ("like_id", "comment_id", "friendship_id"), rest):
        assert {x[key] for x in df.collect()} == set(ids)
    assert after.post_logs.count() == t.post_logs.count() + len(logged)
