"""Structured Streaming jobs that update tables incrementally as lines and workbooks arrive.

Customs lines can arrive up to a year late and must still be included, so no job sets a watermark.
State is one entry per result key unless a job documents otherwise; use the RocksDB state store on
a cluster.
"""
