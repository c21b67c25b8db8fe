"""Operators for preparing training text: de-duplication, filtering, mixing, tokenizing and archiving."""
