"""Structured Streaming jobs.

Trips can arrive months late, and a faulty clock can date one decades ahead, so no job uses a
watermark, which would drop rows. To keep the state store small anyway, it holds only aggregates
whose size grows with the date range. Per-trip state is stored in a table partitioned by
pickup date, and each micro-batch reads only the partitions for its own dates.

Spark may replay a micro-batch after a restart, so every sink here is idempotent.
"""
