"""Operators that prepare text and vectors for training language models.

Every operator is a function over DataFrames. Nothing outside this
subpackage imports it, so the event library works without it.
"""
