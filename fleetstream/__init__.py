"""Batch and streaming processing of shared-bike position reports on Spark.

Raw reports arrive as topic records (key, value, topic, partition, offset,
timestamp) whose value is a JSON document. The package validates them,
reshapes them into stage documents and typed records, publishes them to
topics and daily index tables, and computes the data behind a fleet map:
current positions, map tiles and per-tile counts. Every transform is a
DataFrame -> DataFrame function that works on batch and streaming input.
"""

__all__ = ["schemas"]
