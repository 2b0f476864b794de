"""Batch jobs for devices and their vehicles, trips and training."""
