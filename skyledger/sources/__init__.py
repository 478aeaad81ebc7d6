"""Readers, parsers and table storage."""
