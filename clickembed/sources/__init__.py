"""Readers and writers for raw logs, description vectors, datasets and intermediate tables."""
