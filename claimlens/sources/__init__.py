"""Readers, declared schemas and writers for raw and landed tables."""
