"""Structured Streaming variants of the replay and its audits."""
