"""Structured Streaming jobs that keep results current as rows arrive.

``retail_revenue`` keeps daily revenue as order lines and orders arrive,
``loyalty_points`` keeps running points per customer, and
``league_standings`` keeps every division's table. ``ledger`` holds the
exactly-once output scheme they share: each micro-batch overwrites its own
batch-id partition, so replays after a restart replace rather than add.
"""
