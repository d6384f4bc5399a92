"""Continuous loading of extract files and running totals with Structured Streaming."""
