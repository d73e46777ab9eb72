"""Data modeling techniques implemented as table-agnostic DataFrame transformations."""
