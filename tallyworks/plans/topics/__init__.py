"""Analysis of topic contents and consumer progress."""
