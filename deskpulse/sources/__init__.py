"""Scans of landed source pages and the table sinks."""
