"""Incident analysis based on emergency reports."""
