"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. The rest of the library does not depend on
this subpackage.
"""
