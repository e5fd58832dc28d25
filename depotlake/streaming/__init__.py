"""Structured Streaming jobs. All resume from their checkpoint and tolerate a replayed batch."""
