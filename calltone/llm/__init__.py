"""Prepare text corpora for language model training.

Operators take a DataFrame of *documents* with a ``text`` column and, if they compare documents, an
integer ``doc_id``. They return the same rows with additional columns. An added column overwrites any
input column of the same name; all other columns pass through unchanged.
"""
