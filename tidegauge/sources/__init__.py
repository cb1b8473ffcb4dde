"""Readers and writers for feed files, archives, persisted state and published tables."""
