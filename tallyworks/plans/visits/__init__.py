"""Traffic and audience metrics from the access feed. A location is the raw province and city on a visit record."""
