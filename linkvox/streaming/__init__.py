"""Structured Streaming jobs that update tables incrementally as data arrives.

None of them uses a watermark, because late rows must not be dropped. Their state therefore grows with
the number of distinct keys; use the RocksDB state store on a cluster.
"""
