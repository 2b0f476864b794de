"""Maintenance jobs for the stored tables."""
