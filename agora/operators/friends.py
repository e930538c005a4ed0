"""Friend requests: admitting or refusing a batch as if sent one at a time.

A pair of users is linked at most once, in either direction and any status.
Requests for different pairs never interact, so per unordered pair the first
request that passes every other rule is admitted and every later request of the
pair is a duplicate; earlier refused requests keep their own reason.  The pair
is an equi-join key (least, greatest), never an ``a=x AND b=y OR a=y AND b=x``
nested-loop match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.sequencing import all_not_null, assign_ids, exists_flag, one_per_seq
from agora.functions.text import valid_status
from agora.operators.result import Change, Result
from agora.sources.tables import Tables, cut_lineage


def _pair(df: DataFrame) -> DataFrame:
    return df.withColumn("_lo", F.least("user_id", "friend_id")).withColumn("_hi", F.greatest("user_id", "friend_id"))


def request_friendships(t: Tables, requests: DataFrame) -> Result:
    """Outcome, first that applies: self_request, duplicate_pair, null_value,
    invalid_status, missing_parent, ok.  New ids continue from the last
    issued one in seq order; accepted rows keep the given direction and status.
    """
    # Stored once: every look-up below asks for the requests' keys again.
    req = cut_lineage(_pair(one_per_seq(requests).select("seq", "user_id", "friend_id", "status", "ts")))
    stored = _pair(t.friends.where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()))
    req = exists_flag(req, stored, ["_lo", "_hi"], "_stored")
    req = exists_flag(req, t.users, ["user_id"], "_user")
    req = cut_lineage(exists_flag(req, t.users.withColumnRenamed("user_id", "friend_id"), ["friend_id"], "_friend"))
    is_self = F.col("user_id") == F.col("friend_id")
    has_null = F.col("user_id").isNull() | F.col("friend_id").isNull() | F.col("status").isNull()
    admissible = (~has_null & ~is_self & ~F.col("_stored") & valid_status("status")
                  & F.col("_user") & F.col("_friend"))
    firsts = req.where(admissible).groupBy("_lo", "_hi").agg(F.min("seq").alias("_first"))
    req = req.join(firsts, ["_lo", "_hi"], "left")
    outcome = (F.when(F.coalesce(is_self, F.lit(False)), "self_request")
                .when(F.col("_stored") | (F.col("seq") > F.col("_first")), "duplicate_pair")
                .when(has_null, "null_value")
                .when(~valid_status("status"), "invalid_status")
                .when(~(F.col("_user") & F.col("_friend")), "missing_parent")
                .otherwise("ok"))
    judged = req.withColumn("outcome", outcome)
    accepted = assign_ids(judged.where(F.col("outcome") == "ok")
                                .select("seq", "user_id", "friend_id", "status", "ts"),
                          ["seq"], t.last_id("friends"), "friendship_id")
    new_rows = accepted.select("friendship_id", "user_id", "friend_id", "status", F.col("ts").alias("created_at"))
    outcomes = judged.select("seq", "outcome").join(accepted.select("seq", "friendship_id"), "seq", "left")
    return Result(t.replace(friends=t.friends.unionByName(new_rows)), outcomes, {"friends": Change(added=new_rows)})


def accept_friendships(t: Tables, requests: DataFrame) -> Result:
    """Accept pending friendships: ``user_id`` accepts what ``friend_id`` asked for.

    Outcome, first that applies: null_value, self_request, already_accepted (the pair is
    linked by an accepted row, stored so or made so by an earlier request), no_match (no
    pending row of that direction), ok.  An ok request accepts every such row and returns
    the smallest id among them.  Only the first request that finds a pending row can
    change a pair, so one minimum per pair replaces replaying the log.
    """
    req = _pair(one_per_seq(requests).select("seq", "user_id", "friend_id"))
    # Friendships of the pairs asked about, stored once: every step below starts from them.
    asked = req.select("_lo", "_hi").where(all_not_null(["_lo", "_hi"])).distinct()
    stored = cut_lineage(_pair(t.friends).join(asked, ["_lo", "_hi"], "left_semi")).withColumn("_status", F.lower(F.rtrim("status")))
    # One row per pair and sender, however often the export repeats a friendship.
    waiting = (stored.where("_status = 'pending'").groupBy(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("user_id"))
               .agg(F.min("friendship_id").alias("_waiting")))
    req = exists_flag(req, stored.where("_status = 'accepted'"), ["_lo", "_hi"], "_accepted")
    req = cut_lineage(req.join(waiting, ["user_id", "friend_id"], "left"))
    valid = F.col("user_id") != F.col("friend_id")
    firsts = (req.where(valid & ~F.col("_accepted") & F.col("_waiting").isNotNull())
              .groupBy("_lo", "_hi").agg(F.min("seq").alias("_first")))
    judged = req.join(firsts, ["_lo", "_hi"], "left").withColumn("outcome", (
        F.when(F.col("user_id").isNull() | F.col("friend_id").isNull(), "null_value")
        .when(~valid, "self_request")
        .when(F.col("_accepted") | (F.col("seq") > F.col("_first")), "already_accepted")
        .when(F.col("seq") == F.col("_first"), "ok")
        .otherwise("no_match")))
    judged = cut_lineage(judged)
    done = judged.where("outcome = 'ok'").select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    rows = exists_flag(t.friends, done, ["user_id", "friend_id"], "_done")
    pending = F.lower(F.rtrim("status")) == "pending"
    friends = rows.withColumn("status", F.when(F.col("_done") & pending, "accepted").otherwise(F.col("status")))
    accepted = stored.where("_status = 'pending'").join(done, ["user_id", "friend_id"], "left_semi").withColumn("status", F.lit("accepted"))
    outcomes = judged.select("seq", "outcome", F.when(F.col("outcome") == "ok", F.col("_waiting")).alias("friendship_id"))
    return Result(t.replace(friends=friends.select(*t.friends.columns)), outcomes,
                  {"friends": Change(added=accepted.select(*t.friends.columns), replaces=True)})


def friend_feed(users: DataFrame, friends: DataFrame, posts: DataFrame, k: int = 20) -> DataFrame:
    """Each account's ``k`` newest posts by its accepted friends, position 1 for the newest.

    Only an author's own ``k`` newest posts can reach any feed, so each author is cut to
    those before posts fan out to friends; Spark applies both limits before it shuffles.
    """
    links = friends.where((F.lower(F.rtrim("status")) == "accepted") & (F.col("user_id") != F.col("friend_id")))
    both = (links.select("user_id", F.col("friend_id").alias("author_id"))
            .union(links.select("friend_id", "user_id")).distinct())
    newest = [F.col("created_at").desc_nulls_last(), F.col("post_id").desc()]
    place = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(*newest))
    recent = (posts.select("post_id", F.col("user_id").alias("author_id"), "created_at")
              .withColumn("_place", place("author_id")).where(F.col("_place") <= k).drop("_place"))
    feed = (both.join(users.select("user_id"), "user_id", "left_semi").join(recent, "author_id")
            .withColumn("position", place("user_id")).where(F.col("position") <= k))
    return feed.select("user_id", "position", "post_id", "author_id", "created_at")


# Reference SQL (DuckDB) of acceptances: the same first-come rule with correlated tests.
ACCEPTED_FRIENDSHIPS_SQL = """
WITH f AS (SELECT *, lower(rtrim(status, ' ')) AS s FROM friends),
r AS (
  SELECT a.seq, a.user_id, a.friend_id,
         EXISTS (SELECT 1 FROM f WHERE f.s = 'accepted' AND least(f.user_id, f.friend_id) = least(a.user_id, a.friend_id)
                                   AND greatest(f.user_id, f.friend_id) = greatest(a.user_id, a.friend_id)) AS accepted,
         (SELECT min(friendship_id) FROM f
          WHERE f.s = 'pending' AND f.user_id = a.friend_id AND f.friend_id = a.user_id) AS waiting
  FROM (SELECT DISTINCT seq, user_id, friend_id FROM accept_requests) a),
w AS (
  SELECT *, min(CASE WHEN NOT accepted AND waiting IS NOT NULL AND user_id <> friend_id THEN seq END)
              OVER (PARTITION BY least(user_id, friend_id), greatest(user_id, friend_id)) AS first_ok
  FROM r),
j AS (
  SELECT *, CASE WHEN user_id IS NULL OR friend_id IS NULL THEN 'null_value'
                 WHEN user_id = friend_id THEN 'self_request'
                 WHEN accepted OR seq > first_ok THEN 'already_accepted'
                 WHEN seq = first_ok THEN 'ok' ELSE 'no_match' END AS outcome
  FROM w)
SELECT seq, outcome, CASE WHEN outcome = 'ok' THEN waiting END AS friendship_id FROM j
"""

FRIEND_FEED_SQL = """
WITH a AS (SELECT * FROM friends WHERE lower(rtrim(status, ' ')) = 'accepted' AND user_id <> friend_id),
e AS (SELECT user_id, friend_id AS author_id FROM a UNION SELECT friend_id, user_id FROM a),
f AS (
  SELECT e.user_id, CAST(row_number() OVER (PARTITION BY e.user_id
           ORDER BY p.created_at DESC NULLS LAST, p.post_id DESC) AS INTEGER) AS position,
         p.post_id, e.author_id, p.created_at
  FROM e JOIN posts p ON p.user_id = e.author_id WHERE e.user_id IN (SELECT user_id FROM users))
SELECT * FROM f WHERE position <= 20
"""

# Reference SQL (DuckDB) of the outcomes, with the symmetric pair match spelled out.
FRIEND_REQUEST_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, friend_id, status FROM friend_requests),
v AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM friends x WHERE least(x.user_id, x.friend_id) = least(r.user_id, r.friend_id)
                                              AND greatest(x.user_id, x.friend_id) = greatest(r.user_id, r.friend_id)) AS stored,
         EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
           AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.friend_id) AS parents,
         lower(rtrim(status, ' ')) IN ('pending', 'accepted') AS good_status
  FROM r),
w AS (
  SELECT v.*, (SELECT min(v2.seq) FROM v v2
               WHERE least(v2.user_id, v2.friend_id) = least(v.user_id, v.friend_id)
                 AND greatest(v2.user_id, v2.friend_id) = greatest(v.user_id, v.friend_id)
                 AND v2.user_id <> v2.friend_id AND v2.status IS NOT NULL AND v2.good_status
                 AND v2.parents AND NOT v2.stored) AS first_ok
  FROM v),
j AS (
  SELECT seq, CASE WHEN user_id = friend_id THEN 'self_request'
                   WHEN stored OR seq > first_ok THEN 'duplicate_pair'
                   WHEN user_id IS NULL OR friend_id IS NULL OR status IS NULL THEN 'null_value'
                   WHEN NOT good_status THEN 'invalid_status'
                   WHEN NOT parents THEN 'missing_parent'
                   ELSE 'ok' END AS outcome
  FROM w)
SELECT seq, outcome,
       CASE WHEN outcome = 'ok' THEN (SELECT coalesce(max(friendship_id), 0) FROM friends)
            + row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS friendship_id
FROM j
"""
