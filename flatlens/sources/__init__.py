"""Readers for raw sources, and storage for results and intermediate tables."""
