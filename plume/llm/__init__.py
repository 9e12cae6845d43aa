"""Preparation of large text and embedding corpora for language-model training."""
