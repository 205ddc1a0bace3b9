"""Readers and writers: CSV drops, Parquet layers, Kafka topics and JDBC tables."""
