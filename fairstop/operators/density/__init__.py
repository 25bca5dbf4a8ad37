"""Density-based clustering of geographic points."""
