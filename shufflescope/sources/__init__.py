"""Readers and writers. Readers use explicit schemas, and writers overwrite data only when requested."""
