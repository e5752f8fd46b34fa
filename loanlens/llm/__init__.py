"""Operators that clean, filter and index large text corpora for language-model training."""
