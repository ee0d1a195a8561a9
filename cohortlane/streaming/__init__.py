"""Streaming maintenance of prescription-derived tables."""
