"""Composite models: staging, the availability series and the typical day."""
