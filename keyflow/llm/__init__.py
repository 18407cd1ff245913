"""Preparation of language-model training data: filters, de-duplication, encoding and packing."""
