"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification."""
