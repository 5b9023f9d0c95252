"""Data input and output: feeds, text line formats, sinks and tables."""
