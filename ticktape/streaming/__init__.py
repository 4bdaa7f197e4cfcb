"""Structured Streaming versions of the ingest, correction and analytics jobs.

Streams are file sources with fixed schemas. Stateful results are kept as
date-partitioned Parquet tables maintained in ``foreachBatch``: each
micro-batch rewrites only the trade dates it touches, from the stored rows of
those dates plus the batch. A replayed batch (after a stop) rewrites the same
rows, so results do not depend on batch sizes or restarts.
"""
