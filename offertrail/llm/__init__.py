"""Operators that prepare text for training language models.

They take a DataFrame of documents with at least an integer ``doc_id`` and a ``text`` column.
Nothing else in offertrail depends on this package.
"""
