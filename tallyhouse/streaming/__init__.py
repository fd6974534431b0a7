"""Streaming jobs that update tables incrementally as files arrive.

These jobs must not drop late data, so they have no watermark. State that grows with the stream
(deduplication keys, buffered join rows, per-order totals) is kept in Spark's RocksDB state store,
and results are appended. The cost of a batch thus depends on its size, not on the stream's history.
Monthly and weekly totals are stored in tables, where a batch updates only the affected periods.

Each table records the batch ID in the same commit as its rows, so a batch that is replayed after a
restart is applied exactly once.
"""
