"""Structured Streaming versions of the reports, publishing and log ingest.

Every stream keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so a stopped stream restarts where it left off. Sinks
are written so that replaying a micro-batch after a failure rewrites the
same output instead of adding to it.
"""
