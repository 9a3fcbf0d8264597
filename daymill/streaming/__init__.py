"""Streaming versions of the load jobs, which resume after a restart without losing or duplicating rows.

No stream uses a watermark, because rows can arrive weeks late and must still be counted. Streaming state is
kept in Spark's on-disk state store, where each micro-batch accesses only its own keys.
"""
