"""Readers and writers for databases, CSV files, workbooks, stored tables and the catalog."""
