"""Corpus preparation for language-model training: each module is one operator and its job."""
