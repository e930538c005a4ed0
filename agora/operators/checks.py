"""Data-quality checks for the declared rules of the social tables.

Each check returns the violating rows with enough context to act on them, and
nothing for a clean table.  Checks group by their key with partial aggregation
and join the (unique) result back, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import account_key, valid_status
from agora.sources.schemas import BYTE_LIMITS, CHAR_LIMITS, PRIMARY_KEYS, STORED, TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, column) holding a null; empty strings pass.

    One scan per table: the names of the null columns of a row are gathered into
    an array and exploded.
    """
    frames = []
    for name in STORED:
        cols = [f.name for f in TABLES[name].fields]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        frames.append(tables[name].select(
            F.lit(name).alias("table_name"),
            F.col(PRIMARY_KEYS[name]).alias("row_id"),
            F.explode(nulls).alias("column_name")))
    return _union(frames)


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Values over their declared limit: characters (code points) or UTF-8 bytes."""
    frames = []
    for (table, col), limit in list(CHAR_LIMITS.items()) + list(BYTE_LIMITS.items()):
        measure = F.char_length(col) if (table, col) in CHAR_LIMITS else F.octet_length(col)
        frames.append(tables[table].select(
            F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"),
            F.lit(col).alias("column_name"), measure.cast("long").alias("length"))
            .where(F.col("length") > limit))
    return _union(frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by two or more rows, with the number of copies."""
    frames = []
    for name in STORED:
        key = PRIMARY_KEYS[name]
        frames.append(tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") > 1)
                      .select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "copies"))
    return _union(frames)


def first_holder(users: DataFrame, key: str) -> DataFrame:
    """Per user with a non-null ``key``: the smallest user_id whose value clashes with it."""
    firsts = (users.where(F.col(key).isNotNull())
                   .groupBy(account_key(key).alias("_k"))
                   .agg(F.min("user_id").alias("first_user_id")))
    return (users.where(F.col(key).isNotNull())
                 .join(firsts, account_key(users[key]) == firsts["_k"], "inner")
                 .drop("_k"))


def check_account_keys(users: DataFrame) -> DataFrame:
    """Accounts whose username or email clashes with an older account's."""
    frames = []
    for key in ("username", "email"):
        frames.append(first_holder(users, key)
                      .where(F.col("user_id") > F.col("first_user_id"))
                      .select("user_id", F.lit(key).alias("key_name"), "first_user_id"))
    return _union(frames)


def check_like_pairs(likes: DataFrame) -> DataFrame:
    """Likes repeating an earlier like's (user, post) pair, with the first like's id."""
    pairs = likes.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    firsts = pairs.groupBy("user_id", "post_id").agg(F.min("like_id").alias("first_like_id"))
    return (pairs.join(firsts, ["user_id", "post_id"])
                 .where(F.col("like_id") > F.col("first_like_id"))
                 .select("like_id", "first_like_id"))


# Foreign keys: (child table, column, parent table, parent key).
REFERENCES = [
    ("posts", "user_id", "users", "user_id"),
    ("comments", "user_id", "users", "user_id"),
    ("comments", "post_id", "posts", "post_id"),
    ("likes", "user_id", "users", "user_id"),
    ("likes", "post_id", "posts", "post_id"),
    ("friends", "user_id", "users", "user_id"),
    ("friends", "friend_id", "users", "user_id"),
]


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null reference has no parent row (anti join on the distinct parent keys)."""
    frames = []
    for child, col, parent, key in REFERENCES:
        parents = tables[parent].select(F.col(key).alias(col)).distinct()
        frames.append(tables[child].where(F.col(col).isNotNull())
                      .join(parents, col, "left_anti")
                      .select(F.lit(child).alias("table_name"),
                              F.col(PRIMARY_KEYS[child]).alias("row_id"),
                              F.lit(col).alias("column_name"),
                              F.col(col).alias("missing_id")))
    return _union(frames)


def check_deletable(posts: DataFrame, likes: DataFrame, comments: DataFrame,
                    post_ids: DataFrame) -> DataFrame:
    """Posts asked for deletion that still have likes or comments, with their counts."""
    candidates = (post_ids.select("post_id").where(F.col("post_id").isNotNull()).distinct()
                          .join(posts.select("post_id"), "post_id", "left_semi"))
    like_rows = likes.join(candidates, "post_id", "left_semi").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("like_rows"))
    comment_rows = comments.join(candidates, "post_id", "left_semi").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comment_rows"))
    return (candidates.join(like_rows, "post_id", "left").join(comment_rows, "post_id", "left")
                      .select("post_id",
                              F.coalesce("like_rows", F.lit(0)).cast("long").alias("like_rows"),
                              F.coalesce("comment_rows", F.lit(0)).cast("long").alias("comment_rows"))
                      .where((F.col("like_rows") > 0) | (F.col("comment_rows") > 0)))


def check_status(friends: DataFrame) -> DataFrame:
    """Friendships whose non-null status is neither pending nor accepted."""
    return (friends.where(F.col("status").isNotNull() & ~valid_status("status"))
                   .select("friendship_id", "status"))


def pair_key(a: str = "user_id", b: str = "friend_id") -> list:
    """Unordered pair of two user columns, as two columns usable as an equi-join key."""
    return [F.least(a, b).alias("_lo"), F.greatest(a, b).alias("_hi")]


def check_friend_pairs(friends: DataFrame) -> DataFrame:
    """Stored friendships the admission rule would refuse: self requests and repeated pairs."""
    selfs = (friends.where(F.col("user_id") == F.col("friend_id"))
                    .select("friendship_id", F.lit("self_request").alias("reason"),
                            F.lit(None).cast("long").alias("first_friendship_id")))
    others = friends.where(F.col("user_id") != F.col("friend_id")).select("friendship_id", *pair_key())
    firsts = others.groupBy("_lo", "_hi").agg(F.min("friendship_id").alias("first_friendship_id"))
    dups = (others.join(firsts, ["_lo", "_hi"])
                  .where(F.col("friendship_id") > F.col("first_friendship_id"))
                  .select("friendship_id", F.lit("duplicate_pair").alias("reason"), "first_friendship_id"))
    return selfs.unionByName(dups)


# Reference SQL (DuckDB) of the checks.
def _required_sql() -> str:
    parts = []
    for name in STORED:
        key = PRIMARY_KEYS[name]
        for f in TABLES[name].fields:
            parts.append(f"SELECT '{name}' AS table_name, {key} AS row_id, '{f.name}' AS column_name "
                         f"FROM {name} WHERE {f.name} IS NULL")
    return "\nUNION ALL\n".join(parts)


REQUIRED_VIOLATIONS_SQL = _required_sql()

LENGTH_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, user_id AS row_id, 'username' AS column_name, length(username) AS length
  FROM users WHERE length(username) > 50
UNION ALL SELECT 'users', user_id, 'password', length(password) FROM users WHERE length(password) > 255
UNION ALL SELECT 'users', user_id, 'email', length(email) FROM users WHERE length(email) > 100
UNION ALL SELECT 'friends', friendship_id, 'status', length(status) FROM friends WHERE length(status) > 20
UNION ALL SELECT 'posts', post_id, 'content', strlen(content) FROM posts WHERE strlen(content) > 65535
UNION ALL SELECT 'comments', comment_id, 'content', strlen(content) FROM comments WHERE strlen(content) > 65535
"""

REPEATED_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {PRIMARY_KEYS[n]} AS row_id, count(*) AS copies FROM {n} "
    f"GROUP BY {PRIMARY_KEYS[n]} HAVING count(*) > 1" for n in STORED)

ACCOUNT_KEY_CLASHES_SQL = """
WITH f AS (
  SELECT user_id,
         replace(replace(strip_accents(lower(rtrim(username, ' '))), 'đ', 'd'), 'ß', 'ss') AS un,
         replace(replace(strip_accents(lower(rtrim(email, ' '))), 'đ', 'd'), 'ß', 'ss') AS em
  FROM users)
SELECT a.user_id, 'username' AS key_name, min(b.user_id) AS first_user_id
FROM f a JOIN f b ON a.un = b.un AND b.user_id < a.user_id GROUP BY a.user_id
UNION ALL
SELECT a.user_id, 'email', min(b.user_id)
FROM f a JOIN f b ON a.em = b.em AND b.user_id < a.user_id GROUP BY a.user_id
"""

REPEATED_LIKE_PAIRS_SQL = """
SELECT a.like_id, min(b.like_id) AS first_like_id
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.post_id = b.post_id AND b.like_id < a.like_id
GROUP BY a.like_id
"""

MISSING_REFERENCES_SQL = """
SELECT 'posts' AS table_name, post_id AS row_id, 'user_id' AS column_name, user_id AS missing_id FROM posts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'comments', comment_id, 'user_id', user_id FROM comments
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'comments', comment_id, 'post_id', post_id FROM comments
  WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
UNION ALL SELECT 'likes', like_id, 'user_id', user_id FROM likes
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'likes', like_id, 'post_id', post_id FROM likes
  WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
UNION ALL SELECT 'friends', friendship_id, 'user_id', user_id FROM friends
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'friends', friendship_id, 'friend_id', friend_id FROM friends
  WHERE friend_id IS NOT NULL AND friend_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
"""

BLOCKED_DELETIONS_SQL = """
WITH c AS (SELECT DISTINCT post_id FROM post_requests
           WHERE op = 'delete' AND post_id IN (SELECT post_id FROM posts))
SELECT c.post_id,
       (SELECT count(*) FROM likes l WHERE l.post_id = c.post_id) AS like_rows,
       (SELECT count(*) FROM comments m WHERE m.post_id = c.post_id) AS comment_rows
FROM c
WHERE EXISTS (SELECT 1 FROM likes l WHERE l.post_id = c.post_id)
   OR EXISTS (SELECT 1 FROM comments m WHERE m.post_id = c.post_id)
"""

INVALID_STATUS_SQL = """
SELECT friendship_id, status FROM friends
WHERE status IS NOT NULL AND lower(rtrim(status, ' ')) NOT IN ('pending', 'accepted')
"""

REFUSED_FRIEND_PAIRS_SQL = """
SELECT friendship_id, 'self_request' AS reason, CAST(NULL AS BIGINT) AS first_friendship_id
FROM friends WHERE user_id = friend_id
UNION ALL
SELECT a.friendship_id, 'duplicate_pair', min(b.friendship_id)
FROM friends a JOIN friends b
  ON least(a.user_id, a.friend_id) = least(b.user_id, b.friend_id)
 AND greatest(a.user_id, a.friend_id) = greatest(b.user_id, b.friend_id)
 AND b.friendship_id < a.friendship_id AND b.user_id <> b.friend_id
WHERE a.user_id <> a.friend_id
GROUP BY a.friendship_id
"""
