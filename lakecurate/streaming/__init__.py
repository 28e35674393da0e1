"""Structured Streaming variants of the conversion and the partition profile."""
