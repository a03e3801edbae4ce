"""Structured Streaming jobs: click windows, incremental file conversion, summary refresh."""
