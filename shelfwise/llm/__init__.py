"""Operators that prepare text, page, dialogue and vector tables for language-model training."""
