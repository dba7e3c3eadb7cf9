"""Preparing text corpora for training language models: filtering, de-duplication, tokenizing
and packing of large document tables.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others are ignored or
passed through, as its docstring says) and returns a DataFrame. ``queries`` holds the jobs that
apply them to a folder of tables.
"""
