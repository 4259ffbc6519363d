"""Streaming applications, keyed table state and idempotent sinks."""
