"""Structured Streaming versions of the incremental jobs.

Every stream keeps a checkpoint, so a restart resumes from the last committed
micro-batch.  Append-only outputs use the exactly-once file sink.  Outputs
that change (bars, landed pages, venue vectors) are written per micro-batch
tagged with the batch id, and readers keep the newest row per key, so a
replayed batch never counts twice.
"""
