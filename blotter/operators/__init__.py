"""Reusable DataFrame operators for incident feeds."""
