"""Preparing text corpora for language-model training: filtering, near-duplicates, personal data, mixing, tokens."""
