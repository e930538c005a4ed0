"""Declared schemas of the stored social tables and of the request logs."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


B, S, T = LongType(), StringType(), TimestampNTZType()

TABLES: dict[str, StructType] = {
    "users": _schema(("user_id", B), ("username", S), ("password", S), ("email", S), ("created_at", T)),
    "posts": _schema(("post_id", B), ("user_id", B), ("content", S), ("like_count", B),
                     ("comment_count", B), ("created_at", T)),
    "comments": _schema(("comment_id", B), ("post_id", B), ("user_id", B), ("content", S), ("created_at", T)),
    "likes": _schema(("like_id", B), ("user_id", B), ("post_id", B), ("created_at", T)),
    "friends": _schema(("friendship_id", B), ("user_id", B), ("friend_id", B), ("status", S), ("created_at", T)),
    "post_logs": _schema(("log_id", B), ("post_id", B), ("post_content", S), ("deleted_at", T)),
}

# What jobs derive from the tables and keep beside them.
INDEXES: dict[str, StructType] = {
    "term_index": _schema(("term", S), ("post_id", B), ("positions", ArrayType(IntegerType()))),
}

# The five tables exported by the application; post_logs is produced by the jobs.
STORED = ("users", "posts", "comments", "likes", "friends")

PRIMARY_KEYS = {
    "users": "user_id",
    "posts": "post_id",
    "comments": "comment_id",
    "likes": "like_id",
    "friends": "friendship_id",
    "post_logs": "log_id",
}

LOGS: dict[str, StructType] = {
    "signup_requests": _schema(("seq", B), ("username", S), ("password", S), ("email", S), ("ts", T)),
    "post_requests": _schema(("seq", B), ("op", S), ("post_id", B), ("user_id", B), ("content", S), ("ts", T)),
    "like_requests": _schema(("seq", B), ("op", S), ("user_id", B), ("post_id", B), ("ts", T)),
    "comment_requests": _schema(("seq", B), ("op", S), ("comment_id", B), ("post_id", B), ("user_id", B),
                                ("content", S), ("ts", T)),
    "friend_requests": _schema(("seq", B), ("user_id", B), ("friend_id", B), ("status", S), ("ts", T)),
    "counter_changes": _schema(("seq", B), ("post_id", B), ("kind", S), ("delta", IntegerType()), ("ts", T)),
    "erase_requests": _schema(("seq", B), ("user_id", B), ("ts", T)),
    "accept_requests": _schema(("seq", B), ("user_id", B), ("friend_id", B), ("ts", T)),
}

# Logs that ingestion checks; acceptances hold ids only, which their job judges itself.
INGESTED_LOGS = tuple(name for name in LOGS if name != "accept_requests")

# Declared column limits: characters for short strings, UTF-8 bytes for TEXT columns.
CHAR_LIMITS = {
    ("users", "username"): 50,
    ("users", "password"): 255,
    ("users", "email"): 100,
    ("friends", "status"): 20,
}
BYTE_LIMITS = {
    ("posts", "content"): 65535,
    ("comments", "content"): 65535,
}
CONTENT_BYTES = 65535
