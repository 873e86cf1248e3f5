"""Continuous jobs: ingest landed responses and snapshot files, and keep catalogue tables current.

Every stream keeps its progress in a checkpoint folder, so a stop and restart
resumes where it stopped. Outputs written from ``foreachBatch`` are keyed by the
micro-batch id and replace only that batch's partitions, so a replayed batch
rewrites its own output instead of appending it twice.
"""
