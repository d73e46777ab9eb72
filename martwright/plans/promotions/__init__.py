"""Promotion calendar jobs: coverage and its effect on sales."""
