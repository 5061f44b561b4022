"""Structured Streaming versions of the scoring, monitoring, labelling and ingest jobs.

Each job reads files as they land in a folder, keeps its progress in a checkpoint
folder, and writes so that replaying a micro-batch after a restart changes nothing:
the file sink's own commit log, per-epoch output folders, or keyed upserts. Each runs
until the files present have been processed (`availableNow`), so it can be scheduled
like a batch job or left running with a processing-time trigger.
"""
