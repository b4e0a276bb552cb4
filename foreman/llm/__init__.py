"""Operators that prepare a text corpus and its embeddings for training language models."""
