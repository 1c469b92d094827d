"""Structured Streaming jobs: capturing frames into landing tables and
maintaining keyed tables and minute metrics while feeds stream in."""
