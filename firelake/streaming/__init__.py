"""Structured Streaming jobs over delivered observation files and the weather log."""
