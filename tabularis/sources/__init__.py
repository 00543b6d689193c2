"""Readers, parsers, answer writers and checkpoint storage."""
