"""Jobs for product data from multiple source systems."""
