"""Landing table ingestion and maintenance."""
