"""Formulary and medical benefit rules, applied to whole claim tables."""
