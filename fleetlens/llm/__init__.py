"""Preparing text corpora for language-model training: reading, cleaning, matching, scoring and tokenizing.

Nothing else in the package imports this subpackage.
"""
