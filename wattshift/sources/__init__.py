"""Scans of landed tables, payload normalisation and sinks."""
