"""Readers and writers for input tables, stored tables, file directories and replayed streams."""
