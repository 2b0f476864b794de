"""Readers for stored tables, topics, track files and service responses."""
