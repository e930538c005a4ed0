"""Row-at-a-time models of the write jobs, used only to check the Spark operators.

Each model replays requests one at a time in seq order over plain Python
structures, the way the original database applied them one statement at a time.
"""

from __future__ import annotations

import unicodedata


def account_key(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s)
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    s = s.casefold().replace("đ", "d")
    return s.rstrip(" ")


def dedupe(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def valid_status(s):
    return s is not None and s.rstrip(" ").lower() in ("pending", "accepted")


def floor_add(c, d):
    return max(c + d, 0)


def like_log(users, posts, likes, requests):
    user_ids = {u["user_id"] for u in users}
    counts = {p["post_id"]: p["like_count"] for p in posts}
    rows = {}  # (user, post) -> list of like ids
    for l in likes:
        if l["user_id"] is not None and l["post_id"] is not None:
            rows.setdefault((l["user_id"], l["post_id"]), []).append(l["like_id"])
    next_id = max([l["like_id"] for l in likes] or [0])
    out = []
    for r in dedupe(requests):
        op, u, p = r["op"], r["user_id"], r["post_id"]
        like_id, removed = None, 0
        if op not in ("insert", "delete"):
            outcome = "invalid_op"
        elif u is None or p is None:
            outcome = "null_value"
        elif op == "insert":
            if rows.get((u, p)):
                outcome = "duplicate_key"
            elif u not in user_ids or p not in counts:
                outcome = "missing_parent"
            else:
                next_id += 1
                like_id = next_id
                rows[(u, p)] = [like_id]
                counts[p] = counts[p] + 1
                outcome = "ok"
        else:
            if not rows.get((u, p)):
                outcome = "no_match"
            else:
                removed = len(rows.pop((u, p)))
                if p in counts:
                    counts[p] = max(counts[p] - removed, 0)
                outcome = "ok"
        out.append({"seq": r["seq"], "op": op, "outcome": outcome, "like_id": like_id, "removed": removed})
    return out, counts, rows


def comment_log(users, posts, comments, requests, limit=65535):
    user_ids = {u["user_id"] for u in users}
    counts = {p["post_id"]: p["comment_count"] for p in posts}
    live = {c["comment_id"]: c["post_id"] for c in comments}
    next_id = max([c["comment_id"] for c in comments] or [0])
    out = []
    for r in dedupe(requests):
        op = r["op"]
        cid = None
        pid = None
        if op == "insert":
            content = r["content"]
            if content is not None and len(content.encode("utf-8")) > limit:
                outcome = "too_long"
            elif r["post_id"] is None or r["user_id"] is None or content is None:
                outcome = "null_value"
            elif r["post_id"] not in counts or r["user_id"] not in user_ids:
                outcome = "missing_parent"
            else:
                next_id += 1
                cid, pid = next_id, r["post_id"]
                live[cid] = pid
                counts[pid] += 1
                outcome = "ok"
        elif op == "delete":
            if r["comment_id"] is None:
                outcome = "null_value"
            elif r["comment_id"] not in live:
                outcome = "no_match"
            else:
                cid = r["comment_id"]
                pid = live.pop(cid)
                if pid in counts:
                    counts[pid] = max(counts[pid] - 1, 0)
                outcome = "ok"
        else:
            outcome = "invalid_op"
        out.append({"seq": r["seq"], "op": op, "outcome": outcome, "comment_id": cid, "post_id": pid})
    return out, counts, live


def counter_changes(posts, changes):
    state = {(p["post_id"], k): p[k + "_count"] for p in posts for k in ("like", "comment")}
    for r in dedupe(changes):
        key = (r["post_id"], r["kind"])
        if key in state:
            state[key] = floor_add(state[key], r["delta"])
    return state


def friend_requests(users, friends, requests):
    user_ids = {u["user_id"] for u in users}
    pairs = {frozenset((f["user_id"], f["friend_id"])) for f in friends
             if f["user_id"] is not None and f["friend_id"] is not None}
    next_id = max([f["friendship_id"] for f in friends] or [0])
    out = []
    for r in dedupe(requests):
        u, v, s = r["user_id"], r["friend_id"], r["status"]
        fid = None
        if u is not None and u == v:
            outcome = "self_request"
        elif u is not None and v is not None and frozenset((u, v)) in pairs:
            outcome = "duplicate_pair"
        elif u is None or v is None or s is None:
            outcome = "null_value"
        elif not valid_status(s):
            outcome = "invalid_status"
        elif u not in user_ids or v not in user_ids:
            outcome = "missing_parent"
        else:
            next_id += 1
            fid = next_id
            pairs.add(frozenset((u, v)))
            outcome = "ok"
        out.append({"seq": r["seq"], "outcome": outcome, "friendship_id": fid})
    return out


def register(users, requests):
    names = {account_key(u["username"]) for u in users if u["username"] is not None}
    mails = {account_key(u["email"]) for u in users if u["email"] is not None}
    next_id = max([u["user_id"] for u in users] or [0])
    out = []
    for r in dedupe(requests):
        n, p, e = r["username"], r["password"], r["email"]
        uid = None
        if (n is not None and len(n) > 50) or (p is not None and len(p) > 255) or (e is not None and len(e) > 100):
            outcome = "too_long"
        elif n is not None and account_key(n) in names:
            outcome = "username_taken"
        elif e is not None and account_key(e) in mails:
            outcome = "email_taken"
        elif n is None or p is None or e is None:
            outcome = "null_value"
        else:
            next_id += 1
            uid = next_id
            names.add(account_key(n))
            mails.add(account_key(e))
            outcome = "ok"
        out.append({"seq": r["seq"], "outcome": outcome, "user_id": uid})
    return out


def erase(users, posts, comments, likes, friends, requests):
    users = {u["user_id"] for u in users}
    posts = {p["post_id"]: dict(p) for p in posts}
    comments = {c["comment_id"]: dict(c) for c in comments}
    likes = {l["like_id"]: dict(l) for l in likes}
    friends = {f["friendship_id"]: dict(f) for f in friends}
    logs = []
    out = []
    for r in dedupe(requests):
        u = r["user_id"]
        row = {"seq": r["seq"], "posts_removed": 0, "likes_removed": 0, "comments_removed": 0,
               "friendships_removed": 0}
        if u is None:
            row["outcome"] = "null_value"
        elif u not in users:
            row["outcome"] = "user_not_found"
        else:
            own = {pid for pid, p in posts.items() if p["user_id"] == u}
            for table, key, counter in ((likes, "likes_removed", "like_count"),
                                        (comments, "comments_removed", "comment_count")):
                gone = [i for i, x in table.items() if x["user_id"] == u or x["post_id"] in own]
                for i in gone:
                    pid = table.pop(i)["post_id"]
                    if pid in posts and pid not in own:
                        posts[pid][counter] = max(posts[pid][counter] - 1, 0)
                row[key] = len(gone)
            gone_f = [i for i, f in friends.items() if f["user_id"] == u or f["friend_id"] == u]
            for i in gone_f:
                friends.pop(i)
            row["friendships_removed"] = len(gone_f)
            for pid in sorted(own):
                p = posts.pop(pid)
                logs.append({"log_id": len(logs) + 1, "post_id": pid, "post_content": p["content"],
                             "deleted_at": r["ts"]})
            row["posts_removed"] = len(own)
            users.discard(u)
            row["outcome"] = "ok"
        out.append(row)
    return out, posts, logs, likes, comments, friends


def delete_posts(posts, likes, comments, requests):
    posts = {p["post_id"]: p for p in posts}
    children = {l["post_id"] for l in likes} | {c["post_id"] for c in comments}
    out, logs = [], []
    for r in dedupe(requests):
        pid = r["post_id"]
        log_id = None
        if pid is None:
            outcome = "null_value"
        elif pid not in posts:
            outcome = "no_match"
        elif pid in children:
            outcome = "has_children"
        else:
            p = posts.pop(pid)
            log_id = len(logs) + 1
            logs.append({"log_id": log_id, "post_id": pid, "post_content": p["content"], "deleted_at": r["ts"]})
            outcome = "ok"
        out.append({"seq": r["seq"], "outcome": outcome, "log_id": log_id})
    return out, logs
