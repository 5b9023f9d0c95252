"""Structured Streaming jobs.

Every ``start_*`` function takes its input streams, its sinks and a ``JobRun``, and returns the running query.
"""
