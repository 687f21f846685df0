"""Structured Streaming jobs that update lake tables as new files arrive.

Late data is detected per asset against stored data, so no job uses an event-time watermark.
Each micro-batch is a single atomic, idempotent commit, which gives exactly-once semantics.
"""
