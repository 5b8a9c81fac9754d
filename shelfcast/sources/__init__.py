"""Readers for input tables and files, and idempotent writers for results."""
