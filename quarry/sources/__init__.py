"""Readers and writers: typed tables, files, reports, JDBC and a paged API."""
