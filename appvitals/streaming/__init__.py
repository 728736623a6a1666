"""Structured Streaming jobs that process log files from landing folders, oldest load first.

Every job takes a ``checkpoint`` folder and resumes from it. Without ``every``, it processes all available
data and returns its stored output; with ``every``, it keeps running at that trigger interval.
"""
