"""Structured Streaming jobs over change notifications, with checkpointed, restartable state."""
