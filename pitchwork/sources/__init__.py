"""Readers and writers for tables, delivered files, prediction files, documents and saved models."""
