"""Reusable relational operators built from Spark built-ins."""
