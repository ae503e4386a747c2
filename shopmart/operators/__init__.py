"""Reusable DataFrame transformations; none of them knows where data lives."""
