"""Operators that prepare documents for language-model training, each a DataFrame job.

Documents are rows with ``doc_id`` and ``text``; other columns are carried along unless an
operator says otherwise. Nothing else in the library depends on this package.
"""
