"""Readers and writers: telemetry tables, stores, topics and file exports."""
