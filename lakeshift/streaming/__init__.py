"""Structured Streaming jobs: file landing and history maintenance with checkpoints."""

__all__ = []
