"""Models trained and tested on the landing table."""
