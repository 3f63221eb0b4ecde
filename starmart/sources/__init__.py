"""Readers, writers, declared schemas and the code-list loader."""
