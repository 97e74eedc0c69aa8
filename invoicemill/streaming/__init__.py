"""Structured Streaming versions of the jobs, reading from file sources.

No stream uses a watermark: rows can arrive weeks late and must not be dropped. Results are
independent of arrival order and micro-batch boundaries.
"""
