"""Readers for input files and tables, and writers for results."""
