"""Structured Streaming jobs with checkpointed progress and watermark-bounded state."""
