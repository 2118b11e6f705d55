"""Keeping results current while an order export arrives as a stream of files.

Every job is a Structured Streaming query with a checkpoint, so a stopped job
resumes from its saved progress.  Each micro-batch is written with
``foreachBatch`` to a folder named by its batch id and replaced on replay, so a
batch re-run after a failure is never counted twice.  Results that depend on all
rows so far (deduplication, category price statistics) are kept as small
mergeable summaries and recombined when read.
"""
