"""Readers for raw data: source feeds, landing directories and embedded JSON."""
