"""Latency and clickstream analysis of the web log."""
