"""Readers and writers: tab-separated action logs, catalog tables, JDBC."""
