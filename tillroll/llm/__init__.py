"""Operators that prepare text corpora for training: fingerprints, tokens, mixing, de-duplication and filters.

Nothing else in the library imports this subpackage.
"""
