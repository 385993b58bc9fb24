"""Readers and writers for staging tables, the response log and landed files."""
