"""Streaming jobs, sinks and stateful operators (Structured Streaming)."""
