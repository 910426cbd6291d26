"""Readers and writers for delivered files, versioned tables, scratch storage and databases."""
