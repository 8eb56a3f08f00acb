"""Structured Streaming jobs that keep consolidated facts and dimensions current as feeds arrive."""
