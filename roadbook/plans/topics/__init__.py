"""Jobs that publish to and audit the broker's topics."""
