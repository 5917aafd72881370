"""Structured Streaming versions of the jobs.

Every stream keeps its state and progress in a checkpoint folder on shared storage, so
a stopped or failed query resumes where it left off without losing or repeating input.
The ``*_job`` functions run a stream to the end of the available input
(``availableNow``) and return its final result.
"""
