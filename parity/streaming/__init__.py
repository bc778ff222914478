"""Streaming and incremental reconciles."""
