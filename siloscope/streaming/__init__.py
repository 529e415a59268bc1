"""Structured Streaming services that can be stopped at any time and resumed."""
