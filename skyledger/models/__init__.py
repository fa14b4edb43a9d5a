"""Machine learning models. Training saves each to a new directory of Parquet tables, which is all scoring needs."""
