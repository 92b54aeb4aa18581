"""Relational operators: models, metrics, upserts and data checks."""
