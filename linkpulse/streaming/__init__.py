"""Structured Streaming: replay, ingest, archive and live statistics."""
