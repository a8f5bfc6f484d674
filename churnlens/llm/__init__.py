"""Operators that prepare training text: scoring, filtering, de-duplication, mixing and formatting."""
