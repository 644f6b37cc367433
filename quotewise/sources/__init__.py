"""Readers and writers for tables, the landing folder and remote services."""
