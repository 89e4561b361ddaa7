"""Reusable DataFrame building blocks: keys, row aggregates, dimension maintenance and
table rules."""
