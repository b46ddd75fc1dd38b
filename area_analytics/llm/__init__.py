"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and whatever else it
carries). Operators read the columns they need by name, return narrow tables of results keyed by
``doc_id``, and leave joining results to documents to the caller, so other columns never clash.
"""
