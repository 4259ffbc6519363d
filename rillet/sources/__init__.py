"""Declared record schemas, topic folders, text lines and Avro container files."""
