"""Structured Streaming jobs that incrementally update a store's tables.

State is kept in those tables rather than in Spark's state store. Arbitrarily late data is accepted, so
state could never be evicted, and a state store assigns each key to a single task, which one very large
session would overload. Each micro-batch reads back only the keys it affects, and replays are idempotent.
"""
