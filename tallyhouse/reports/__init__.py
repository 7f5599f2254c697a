"""Pivots, cubes and other reports over the star schema."""
