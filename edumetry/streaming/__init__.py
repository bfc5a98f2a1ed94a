"""Structured Streaming versions of grading and mastery that equal their batch twins."""
