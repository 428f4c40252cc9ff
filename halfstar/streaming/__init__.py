"""Structured Streaming jobs for incoming ratings and prediction requests."""
