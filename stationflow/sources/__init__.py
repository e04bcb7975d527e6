"""Readers and writers: snapshot documents, JSON lines and tables."""
