"""Ingestion of uploaded track files and publishing of the messages derived from them."""
