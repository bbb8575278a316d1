"""Readers and writers: parquet tables, change-data-capture and delimited logs,
JSON streams, seed files, JDBC and Avro."""
