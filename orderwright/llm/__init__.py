"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` (or ``pages``) DataFrame and the
job that runs it with production settings. Nothing else in the library imports this
subpackage.
"""
