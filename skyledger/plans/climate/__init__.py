"""Analyses of each city's weather over time."""
