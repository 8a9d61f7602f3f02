"""Readers for the source tables and writers for exported files."""
