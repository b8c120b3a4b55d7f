"""Readers for the raw extracts, CSV loads and the text feed of order lines."""
