"""Structured Streaming loads of landed extracts."""
