"""Readers and writers: CSV with declared or inferred schemas, JSON, Avro, ORC, Parquet, and
catalog tables."""
