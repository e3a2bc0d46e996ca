"""Readers of broker records and export files."""
