"""Preparing text for language-model training: scoring, de-duplication, clean-up and mixing."""
