"""Conformed dimensions shared by all subject areas."""
