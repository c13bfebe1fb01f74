"""Load raw lines into typed tables and quarantine invalid lines."""
