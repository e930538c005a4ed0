"""Merged accounts, influence and trends against plain Python over the same rows."""

import datetime
import math
import re
from collections import Counter, defaultdict

import model
import pytest
from conftest import data_dir
from test_streams import run_twice

from agora.functions.text import STOPWORDS
from agora.operators import influence, merging, search
from agora.sources import snapshots
from agora.sources.schemas import TABLES
from agora.sources.tables import load_tables, read_log
from agora.streaming import jobs as streams

NOW = datetime.datetime(2026, 3, 1)


def plain(df):
    return [r.asDict() for r in df.collect()]


def merged_by_hand(t):
    """The outcome rows and tables of a merge, one row at a time."""
    users, posts, comments, likes, friends = ({next(iter(r.values())): r for r in plain(df)} for _, df in t.items()[:5])
    oldest, kept, out = {}, {}, set()
    for u in sorted(users):
        key = model.account_key(users[u]["email"])
        if key:
            kept[u] = oldest.setdefault(key, u)
    gone = {u: k for u, k in kept.items() if u != k}
    out |= {("users", u, "removed", k) for u, k in gone.items()}
    moved = defaultdict(set)
    for name, table, ends in (("posts", posts, ["user_id"]), ("comments", comments, ["user_id"]), ("likes", likes, ["user_id"]),
                              ("friends", friends, ["user_id", "friend_id"])):
        for k, r in table.items():
            if any(r[e] in gone for e in ends):
                moved[name].add(k)
                r.update({e: gone.get(r[e], r[e]) for e in ends})
    removed = {"likes": set(), "friends": {k for k in moved["friends"] if friends[k]["user_id"] == friends[k]["friend_id"]}}
    state = lambda r: (r["status"] or "").rstrip(" ").lower() != "accepted"
    for name, table, pair, order in (("likes", likes, lambda r: (r["user_id"], r["post_id"]), lambda r: 0),
                                     ("friends", friends, lambda r: frozenset((r["user_id"], r["friend_id"])), state)):
        groups = defaultdict(list)
        for k, r in table.items():
            if name == "likes" or r["user_id"] != r["friend_id"]:
                groups[pair(r)].append(k)
        for same in groups.values():
            if moved[name] & set(same):
                removed[name] |= set(sorted(same, key=lambda k: (order(table[k]), k))[1:])
    for k in removed["likes"]:
        post = posts.get(likes.pop(k)["post_id"])
        if post:
            post["like_count"] = max(post["like_count"] - 1, 0)
    for name in ("likes", "friends"):
        out |= {(name, k, "removed", None) for k in removed[name]}
    out |= {(name, k, "moved", None) for name in moved for k in moved[name] - removed.get(name, set())}
    users, friends = ({k: r for k, r in table.items() if k not in drop} for table, drop in ((users, gone), (friends, removed["friends"])))
    return out, dict(users=users, posts=posts, comments=comments, likes=likes, friends=friends)


def repeated_accounts(spark):
    """A small network, made up for the test, in which merged accounts share likes and friendships."""
    rows = {
        "users": [(k, f"u{k}", "x", mail, NOW) for k, mail in enumerate(
            ["a@x.test", "A@x.test ", "b@x.test", None, "  ", "  ", "b@x.test", "á@x.test"], 1)],
        "posts": [(1, 2, "text", 1, 0, NOW), (2, 3, "text", 5, 0, NOW), (3, 7, None, 0, 0, NOW)],
        "comments": [(1, 1, 8, "text", NOW), (2, 1, 4, "text", NOW)],
        "likes": [(1, 8, 1, NOW), (2, 2, 1, NOW), (3, 1, 1, NOW), (4, 3, 2, NOW), (5, 3, 2, NOW), (6, 4, 3, NOW), (7, 7, 3, NOW)],
        "friends": [(1, 1, 2, "accepted", NOW), (2, 1, 3, "pending", NOW), (3, 7, 8, "Accepted ", NOW), (4, 3, 3, "pending", NOW),
                    (5, 4, 5, None, NOW), (6, 5, 4, None, NOW), (7, 7, 7, "pending", NOW)],
        "post_logs": [],
    }
    return snapshots.Tables(**{name: spark.createDataFrame(rows[name], TABLES[name]) for name in TABLES})


@pytest.mark.parametrize("source", ["made up", "sf0.01", "odd"])
def test_merged_accounts(spark, tmp_path, source):
    t = repeated_accounts(spark) if source == "made up" else load_tables(spark, data_dir(source))
    want, tables = merged_by_hand(t)
    result = merging.merge_accounts(t)
    outcomes = [tuple(r) for r in result.outcomes.collect()]
    assert set(outcomes) == want and len(outcomes) == len(want)
    for name, rows in tables.items():
        assert {r[0]: r.asDict() for r in getattr(result.tables, name).collect()} == rows


def test_influence_solves_its_equations(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    users, author = [r["user_id"] for r in plain(t.users)], {r["post_id"]: r["user_id"] for r in plain(t.posts)}
    seen = {(r["user_id"], r["post_id"]) for df in (t.likes, t.comments) for r in plain(df)}
    weight = Counter((u, author[p]) for u, p in seen if p in author and author[p] != u and u in set(users) and author[p] in set(users))
    total = Counter()
    for (u, _), n in weight.items():
        total[u] += n
    score = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        idle = sum(s for u, s in score.items() if not total[u])
        following = dict.fromkeys(users, 0.15 / len(users) + 0.85 * idle / len(users))
        for (u, v), n in weight.items():
            following[v] += 0.85 * score[u] * n / total[u]
        score = following
    found = {r["user_id"]: r["score"] for r in influence.rank_accounts(t.users, t.posts, t.likes, t.comments).collect()}
    assert found.keys() == score.keys() and math.isclose(sum(found.values()), 1, rel_tol=1e-3)
    assert all(math.isclose(found[u], s, rel_tol=1e-3) for u, s in score.items())
    assert influence.rank_accounts(t.users.limit(0), t.posts, t.likes, t.comments).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trending_terms(spark, folder):
    posts = plain(load_tables(spark, data_dir(folder)).posts)
    monday = lambda at: at.date() - datetime.timedelta(at.weekday())
    weeks, held = Counter(), defaultdict(Counter)
    for p in (p for p in posts if p["created_at"]):
        week = monday(p["created_at"])
        weeks[week] += 1
        words = set(re.findall(r"\w+", model.account_key(p["content"] or "") or ""))
        held[week].update(w for w in words if 3 <= len(w) <= 84 and w not in STOPWORDS)
    want = []
    for week in weeks:
        before = week - datetime.timedelta(7)
        if before in weeks:
            rise = {w: n * weeks[before] - held[before][w] * weeks[week] for w, n in held[week].items()}
            top = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w))[:20]
            want += [(week, k, w, held[week][w], held[before][w]) for k, w in enumerate(top, 1)]
    found = search.trending_terms(load_tables(spark, data_dir(folder)).posts).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    assert all(math.isclose(r["rise"], r["posts"] / weeks[r["week"]] - r["posts_before"] / weeks[r["week"] - datetime.timedelta(7)],
                            abs_tol=1e-12) for r in found)


def test_trending_posts_stream(spark):
    found = run_twice(spark, streams.stream_trending_posts, "counter_changes").collect()
    known = {p["post_id"] for p in plain(load_tables(spark, data_dir("sf0.01")).posts)}
    gains = defaultdict(Counter)
    for r in model.dedupe(plain(read_log(spark, data_dir("sf0.01"), "counter_changes"))):
        if r["post_id"] in known and r["kind"] in ("like", "comment"):
            gains[r["ts"].date()][r["post_id"]] += r["delta"]
    want = []
    for day, posts in gains.items():
        top = sorted((p for p, n in posts.items() if n > 0), key=lambda p: (-posts[p], p))[:10]
        want += [(day, k, p, posts[p]) for k, p in enumerate(top, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
