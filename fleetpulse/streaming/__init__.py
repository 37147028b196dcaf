"""Structured Streaming forms of the delta operators and the findings they feed."""
