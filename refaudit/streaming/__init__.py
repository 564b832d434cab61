"""Structured Streaming jobs over the referral log and referral versions.

Every job reads its table with the file stream source, processes each
micro-batch in `foreachBatch`, and keeps its results in versioned tables
(`<table>/v=<batch id>`, written with dynamic partition overwrite).  A
micro-batch that is replayed after a failure rewrites the same version from
the same previous version, so the output is exactly-once even though the
sink is at-least-once; the checkpoint records which batches are done, so a
restarted job continues where it stopped.
"""
