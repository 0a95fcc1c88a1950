"""Operators that prepare text, web pages and embeddings as language-model training data.

Python functions of this subpackage travel to Spark's workers by value, so executors need only
the third-party libraries, not an installed copy of the package.
"""
