"""Readers and writers at the edges: event table, raw documents, result store, JDBC."""
