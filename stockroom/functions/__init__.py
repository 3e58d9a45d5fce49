"""Shared column expressions, the query clock and ranking helpers."""
