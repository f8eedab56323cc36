"""Structured Streaming jobs over the message topic.

Backfills arrive months late and must still be processed, so no job uses a watermark on a reading's event time. Jobs
with small state keep it in Spark's state store. The others persist their state in day-partitioned tables, which can
grow without limit, and each micro-batch reads and rewrites only the affected partitions.
"""
