"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive arbitrarily late and must not be dropped, so no job uses a watermark. Per-key state
is stored in RocksDB, and each micro-batch writes only its own changes to a keyed table.
"""
