"""Readers and writers for input tables, line-aligned text, versioned tables and saved models."""
