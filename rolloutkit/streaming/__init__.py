"""Structured Streaming entry points over the consumed message topics."""
