"""Structured Streaming jobs over the command, interaction and change feeds."""
