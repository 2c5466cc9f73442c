"""Structured Streaming jobs that keep the store current as data arrives."""
