"""Training-data operations: deduplication, language, extraction, mixing, tokens, packing and vector search.

Nothing else in the library imports this subpackage.
"""
