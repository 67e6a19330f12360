"""Topic sources: Kafka topics or directories of envelope files, batch or stream."""

from fleetstream.sources.topics import read_table, read_topic, read_topic_stream, table_path

__all__ = ["read_table", "read_topic", "read_topic_stream", "table_path"]
