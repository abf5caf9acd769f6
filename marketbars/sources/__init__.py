"""Readers and writers: landed tables and answers, request lists, files, JDBC, HTTP."""
