"""Readers and writers for input tables, node files, databases, results and scratch storage."""
