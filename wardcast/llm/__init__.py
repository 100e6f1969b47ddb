"""Text corpus preprocessing for language model training: filtering, deduplication and sequence packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. See this package's README.md.
"""
