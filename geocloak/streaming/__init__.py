"""Structured Streaming jobs that incrementally update stored tables.

Late records are never dropped, so the jobs use no watermarks. Spark's state store therefore holds only
the latest position of each user. All other job state, such as the ids seen so far, is persisted in the
job's tables.
"""
