"""Structured Streaming jobs that keep tables current as files, results and cards arrive."""
