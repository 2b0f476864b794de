"""Geofencing: match tracks against circular zones."""
