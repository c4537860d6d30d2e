"""Structured Streaming versions of the batch jobs.

Rows can arrive days late and must not be dropped, so queries have no watermark and state is kept
indefinitely, in RocksDB if the session comes from ``build_session``. Each function takes streaming
DataFrames from any source and returns started queries. If ``every`` is set, the queries keep
running at that trigger interval; otherwise they process the available data and stop.
"""
