"""Operators for preparing text and vector corpora that language models train on."""
