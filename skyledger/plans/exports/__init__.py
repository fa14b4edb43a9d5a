"""Queries that write CSV exports and read them back."""
