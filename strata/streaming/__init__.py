"""Structured Streaming jobs with checkpoints: silver cleaning of arriving files and topic decoding."""
