"""Metrics for grid cells and streets."""
