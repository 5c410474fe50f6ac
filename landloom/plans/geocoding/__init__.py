"""Jobs that geocode free-text locations."""
