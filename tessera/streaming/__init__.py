"""Incremental jobs on Structured Streaming with state kept in versioned tables."""
