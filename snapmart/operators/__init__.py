"""Reusable, domain-agnostic DataFrame operators that handle data skew."""
