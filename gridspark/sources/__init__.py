"""Declared schemas and readers for the landed raw feeds."""
