"""Structured Streaming jobs over landing folders: loads, latest rows,
continuous consolidation and change events.

Each job writes through ``foreachBatch`` into tables partitioned by batch id
(or by key bucket) with dynamic partition overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding to it; the
checkpoint then records the batch as done only after its output is written.
"""
