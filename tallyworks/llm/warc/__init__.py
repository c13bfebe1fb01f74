"""WARC record parsing, file I/O, and an archive with payload deduplication."""
