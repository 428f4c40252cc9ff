"""Text corpus preparation for language model training: extraction, filtering, deduplication, search and packing.

Nothing else in the library depends on this subpackage.
"""
