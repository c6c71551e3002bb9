"""Operators that prepare text and vectors for training language models.

Tokenization, near-copies, repeated passages, token counts, personal data, quality, nearest neighbours,
mixing and licences. Nothing outside this subpackage imports it.
"""
