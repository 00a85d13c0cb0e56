"""Incrementally update an existing warehouse without a full reload."""
