"""Readers, schemas and sinks for the project's tables."""
