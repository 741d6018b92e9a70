"""Structured Streaming jobs that update the medallion layers, the audit archive and the alert tables.

The jobs do not use watermarks, because late records must never be dropped. Small state is managed by
Spark's built-in streaming aggregations. State that would grow with the stream is stored in a table,
and each micro-batch reads only the affected dates. All writes are idempotent, so replaying a
micro-batch after a restart neither loses nor duplicates rows.
"""
