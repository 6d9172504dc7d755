"""Synthetic health plan tables at any scale, for demos and load testing."""
