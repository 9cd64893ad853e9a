"""Incremental ingestion with Structured Streaming.

Landed files are read with a file stream source; each micro-batch is merged
into the stored tables by keyed upsert inside ``foreachBatch``.  Every merge
picks the winning row by data order (fetch time, retrieve time, landing
time), never by arrival, so the stored result does not depend on how the
arrivals were cut into batches, and replaying a batch after a failure
changes nothing.  Progress lives in the query's checkpoint folder.
"""
