"""Readers and writers: stored tables, CSV files and raw delivered CSV lines."""
