"""Reading, validating and writing API responses and topic messages."""
