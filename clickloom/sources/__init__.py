"""Readers for tables and text files, and writers for job output."""
