"""End-to-end jobs: each reads a folder of raw tables and returns a result DataFrame."""
