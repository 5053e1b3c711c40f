"""Structured Streaming: the exactly-once file sync and streaming upserts of current sale lines."""
