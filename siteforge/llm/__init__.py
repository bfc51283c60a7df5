"""Operators that prepare text for language-model training: search, deduplication, filtering, classification, mixing."""
