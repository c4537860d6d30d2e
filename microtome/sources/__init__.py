"""Readers and writers for input tables, stored tables, coordinate lists and slide files."""
