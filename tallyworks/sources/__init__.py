"""Readers for stored tables, text files and streaming sources, and parsers that turn their lines into records."""
