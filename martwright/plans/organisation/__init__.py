"""Jobs for the organisation hierarchy."""
