"""Structured Streaming forms of the jobs.

Every streaming job writes through a checkpointed sink: the file sink (exactly
once through its commit log), or, for update-mode results, ``foreachBatch``
appends per batch id read back as the latest row per key. Nothing is ever
deleted or overwritten. The job
functions in ``jobs`` run a query to completion (``availableNow``) over the
landed tables and return what the sink committed, read back as a batch table.
"""
