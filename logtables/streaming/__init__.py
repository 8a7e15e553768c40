"""Structured Streaming: landing streams, per-batch actions and windowed state."""
