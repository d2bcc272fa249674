"""Structured Streaming jobs for requests, tickets and uploaded files."""
