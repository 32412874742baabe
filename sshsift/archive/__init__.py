"""Archived alerts and analyst verdicts. Rows with the same id are duplicates and count once."""
