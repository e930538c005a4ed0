"""Spark jobs for a small social network's data: validated ingestion, engagement
counters, friendship admission, activity reports, account erasure with an audit
trail and full-text search over posts, in batch and Structured Streaming form."""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
