"""Structured Streaming: scoring, live monitors and online learning."""
