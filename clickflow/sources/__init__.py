"""Readers: topic records, dimension tables and delimited text."""
