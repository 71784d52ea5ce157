"""Structured Streaming forms of attendance capture and login lockout."""
