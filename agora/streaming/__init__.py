"""Structured Streaming forms of the jobs: the same rules, applied as data arrives."""
