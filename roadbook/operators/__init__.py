"""Skew-resistant DataFrame transformations that keep tasks small when one key holds much of the data."""
