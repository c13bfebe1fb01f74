"""Jobs and queries for employee, department and people data."""
