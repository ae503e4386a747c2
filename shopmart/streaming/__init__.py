"""Continuous variants of the events load and an hourly event count."""
