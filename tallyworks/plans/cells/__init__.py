"""Cell tables for blog posts and users."""
