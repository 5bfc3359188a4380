"""Structured Streaming jobs over landing folders of click, request and event files."""
