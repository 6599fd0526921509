"""Readers and writers: tables, the export archive, text lines, dictionaries, JDBC."""
