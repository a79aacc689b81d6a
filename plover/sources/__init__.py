"""Readers for the stored tables and the raw JSON-lines feed, and result sinks."""
