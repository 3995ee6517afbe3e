"""Connectors at the edges: topic, Parquet tables, CSV corpus, JDBC and folder tables."""
