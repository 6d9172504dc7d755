"""Training data preparation for language models: extraction, filtering, deduplication, mixing and packing.

Each module provides one operator, a function from DataFrames to DataFrames. ``claimloom.llm.jobs`` runs each
operator on a folder of tables. Nothing else in the library depends on this package.
"""
