"""Operators that turn a large table of raw texts into training data for language models."""
