"""Algorithms on undirected graphs represented as an edge DataFrame: `src`, `dst` and, where needed, `weight`."""
