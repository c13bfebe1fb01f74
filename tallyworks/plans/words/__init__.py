"""Word frequency analysis for the free-text feeds."""
