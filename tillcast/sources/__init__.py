"""Readers and writers for input tables, CSV files, relational databases and job output tables."""
