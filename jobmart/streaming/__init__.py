"""Structured Streaming jobs over landing posting files and the audit log.

Landing files arrive whole and in ascending (ingested_at, src_file) order;
each micro-batch holds one or more whole files. Seen jobs, (day, job)
pairs and running counts live in Spark's state store, checkpointed with the
query. Sinks write each batch's output to that batch's own partition (or
replace a complete-mode table), so a replayed batch writes exactly what it
wrote before. The warehouse load is its own state: it inserts only keys
that are not stored.
"""
