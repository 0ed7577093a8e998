"""Structured Streaming jobs over the shared message stream.

A *consumer* processes micro-batches of messages (`message_id`, `arrived_at`, `source_system`, `payload`).
`runner` either runs it continuously or drains the available input. State is kept in lake tables without
a watermark, so messages may arrive out of order and arbitrarily late. Every write either records its
micro-batch offset or is idempotent, so a restart neither loses nor duplicates rows.
"""
