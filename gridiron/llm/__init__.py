"""Preparation of training text for language models.

Operators take and return DataFrames of documents (``doc_id``, ``text`` and any
further columns); ``jobs`` applies each one to a folder of tables.  Nothing
else in the library depends on this subpackage.
"""
