"""User action metrics by city."""
