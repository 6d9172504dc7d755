"""Reusable operators that keep joins, rankings and graph algorithms distributed across the cluster."""
