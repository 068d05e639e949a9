"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames. The documents table has the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; further columns are
carried along or ignored, whatever their names.
"""
