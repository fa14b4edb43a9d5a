"""Weather-feed ingestion and analytics on Apache Spark.

API responses are published to a topic and ingested into a single landing table, which feeds
views, exports, audits and models.
"""

__version__ = "0.1.0"
