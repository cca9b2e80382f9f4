"""Training data preparation for language models: deduplication, filtering, search, mixing and tokenization.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. Nothing else in
the library depends on this package.
"""
