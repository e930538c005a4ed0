"""Read-only views and key lookups over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import account_key

PROFILE_COLUMNS = ["user_id", "username", "email", "created_at"]


def user_info(users: DataFrame) -> DataFrame:
    """Public profile of every account; the password column is never selected."""
    return users.select(*PROFILE_COLUMNS)


def post_engagement(posts: DataFrame) -> DataFrame:
    """Each post with its stored counters, as stored (nothing is recounted)."""
    return posts.select("post_id", "content", "like_count", "comment_count")


def find_users_by_key(users: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """Accounts whose ``key`` (username or email) equals a probe by account key.

    ``probes`` has one string column ``probe``; distinct non-null probes are used.
    One row per (probe, matched account).  The join is an equi-join on folded
    strings, so Spark plans it as a hash or sort-merge join, never a nested loop.
    """
    p = probes.select("probe").where(F.col("probe").isNotNull()).distinct()
    u = users.select(*PROFILE_COLUMNS).where(F.col(key).isNotNull())
    joined = p.join(u, account_key(p["probe"]) == account_key(u[key]), "inner")
    return joined.select("probe", *[u[c] for c in PROFILE_COLUMNS])


def find_users_by_id(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Profile rows of the accounts whose id is in ``ids.user_id``."""
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.join(wanted, "user_id", "left_semi").select(*PROFILE_COLUMNS)


def friendships_of(friends: DataFrame, ids: DataFrame) -> DataFrame:
    """Friendship rows with a listed account at either end, any status.

    The ``a OR b`` match is two equi-joins against the distinct ids (one per end),
    never a nested-loop join; a row matching at both ends appears once.
    """
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    by_user = wanted.select(F.col("user_id"), F.lit(True).alias("_u"))
    by_friend = wanted.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("_f"))
    flagged = friends.join(by_user, "user_id", "left").join(by_friend, "friend_id", "left")
    return (flagged.where(F.col("_u").isNotNull() | F.col("_f").isNotNull())
                   .select("friendship_id", "user_id", "friend_id", "status", "created_at"))


def hash_passwords(signups: DataFrame) -> DataFrame:
    """One row per request; the password becomes its unsalted SHA-256 hex digest.

    This matches the digest the original application stored.  It is unsalted and
    fast, so it is fit for parity with that data, not for protecting passwords.
    """
    from agora.functions.sequencing import one_per_seq

    return one_per_seq(signups).select(
        "seq", "username", F.sha2(F.col("password"), 256).alias("password"), "email", "ts")


# Reference SQL (DuckDB).  ACCOUNT_FOLD is the account comparison spelled out:
# lower case, trailing spaces dropped, accents stripped, đ as d, ß as ss.
ACCOUNT_FOLD = "replace(replace(strip_accents(lower(rtrim({x}, ' '))), 'đ', 'd'), 'ß', 'ss')"

USER_INFO_SQL = "SELECT user_id, username, email, created_at FROM users"

POST_ENGAGEMENT_SQL = "SELECT post_id, content, like_count, comment_count FROM posts"

USERS_BY_USERNAME_SQL = f"""
SELECT p.probe, u.user_id, u.username, u.email, u.created_at
FROM (SELECT DISTINCT username AS probe FROM signup_requests WHERE username IS NOT NULL) p
JOIN users u ON {ACCOUNT_FOLD.format(x='u.username')} = {ACCOUNT_FOLD.format(x='p.probe')}
"""

USERS_BY_EMAIL_SQL = f"""
SELECT p.probe, u.user_id, u.username, u.email, u.created_at
FROM (SELECT DISTINCT email AS probe FROM signup_requests WHERE email IS NOT NULL) p
JOIN users u ON {ACCOUNT_FOLD.format(x='u.email')} = {ACCOUNT_FOLD.format(x='p.probe')}
"""

USERS_BY_ID_SQL = """
SELECT user_id, username, email, created_at FROM users
WHERE user_id IN (SELECT user_id FROM erase_requests)
"""

FRIENDSHIPS_OF_SQL = """
SELECT * FROM friends
WHERE user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
   OR friend_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
"""

HASHED_SIGNUPS_SQL = """
SELECT DISTINCT seq, username, sha256(password) AS password, email, ts FROM signup_requests
"""
