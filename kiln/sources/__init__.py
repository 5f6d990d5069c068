"""Readers and writers for text landing files, JSON, JDBC databases and search indexes."""
