"""Preparation of text corpora for language-model training, as Spark jobs over a ``documents`` table.

Nothing else in the package imports this sub-package.
"""
