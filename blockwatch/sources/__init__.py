"""Readers for the raw feeds, dimension tables and landed files."""
