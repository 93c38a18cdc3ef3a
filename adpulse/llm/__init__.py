"""Operators that prepare text, pages, conversations and vectors for training
language models.  Nothing outside this package imports it."""
