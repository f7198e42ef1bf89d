"""Incremental (Structured Streaming) versions of the history rollups."""
