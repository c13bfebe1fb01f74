"""Sinks for output directories, tables with exactly-once batch writes, and topics. No sink deletes data."""
