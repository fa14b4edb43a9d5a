"""Feed health monitoring and data-quality checks."""
