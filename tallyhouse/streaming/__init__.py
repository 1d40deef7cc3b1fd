"""Structured Streaming jobs that incrementally update warehouse tables as data arrives."""
