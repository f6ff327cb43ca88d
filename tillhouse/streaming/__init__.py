"""Structured Streaming jobs that incrementally maintain tables matching their batch equivalents."""
