"""Typed sources and sinks: state tables, request log, message topics, exports."""
