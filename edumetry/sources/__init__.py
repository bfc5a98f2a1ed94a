"""Readers and writers for the answer-log and tutoring tables."""
