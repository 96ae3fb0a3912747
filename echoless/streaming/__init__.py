"""Structured Streaming jobs. Each returns a started query that resumes from its checkpoint."""
