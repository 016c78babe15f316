"""Incremental loads from a source system into the bronze layer."""
