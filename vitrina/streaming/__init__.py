"""Incremental versions of the catalogue and feed loads, on Structured Streaming."""
