"""Operators that prepare a text corpus for training language models.

Each module implements one operator and documents how it handles edge-case rows; ``queries`` applies
the operators to the standard tables. Nothing else in termweave depends on this package.
"""
