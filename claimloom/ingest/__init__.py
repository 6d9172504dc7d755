"""Validate CSV deliveries and load them into persisted tables."""
