"""Reusable DataFrame operators composed from Spark's built-in plan nodes."""
