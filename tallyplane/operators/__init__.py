"""Reusable, dataset-agnostic DataFrame operators, parameterized by column name."""
