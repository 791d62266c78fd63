"""Structured Streaming jobs: continuous loads that survive restarts.

Each job reads a raw table as a file stream with a declared schema and keeps
its progress in a checkpoint folder. Stateless jobs append through Spark's
exactly-once file sink; keyed jobs upsert each micro-batch into a keyed
table partitioned by trade month (``operators.upsert``) from ``foreachBatch``,
where a replayed batch rewrites the same months with the same rows.
"""
