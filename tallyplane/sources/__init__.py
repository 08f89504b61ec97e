"""Readers and writers for raw exports, typed tables, result files and versioned tables."""
