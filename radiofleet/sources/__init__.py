"""Readers and writers for input tables, CSV logs, result tables and scratch storage."""
