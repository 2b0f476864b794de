"""Batch jobs for roadside camera data."""
