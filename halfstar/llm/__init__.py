"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and sharding.

Unless documented otherwise, operators take DataFrames with doc_id and text columns and ignore any other columns,
regardless of name. Nothing else in the library depends on this package.
"""
