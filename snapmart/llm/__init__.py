"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators read only the columns they
explicitly reference, so extra input columns have no effect, regardless of their names.
"""
