"""Tokenization, token id storage, and training sequence packing."""
