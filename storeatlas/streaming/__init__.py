"""Streaming jobs that update tables incrementally as records arrive.

Records may arrive weeks late and must still be processed, so no job uses a watermark. State is
stored in RocksDB or in tables, and results do not depend on arrival order or batch boundaries.
Each job is a function that takes the record stream and the warehouse and returns a stream writer.
"""
