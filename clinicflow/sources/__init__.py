"""Readers for the clinic tables and the raw request log."""
