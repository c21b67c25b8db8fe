"""Readers and writers: landed tables, the order search source, report files, CSV and JDBC."""
