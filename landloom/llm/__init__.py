"""Preparing text corpora for language-model training: labelling, filtering, deduplicating, mixing and tokenizing."""
