"""Weather and air quality along rides."""
