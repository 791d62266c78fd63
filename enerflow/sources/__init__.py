"""Readers, payload flattening and table sinks."""
