"""Text corpus preprocessing for language model training.

A documents table is any table with an integer ``doc_id`` and a ``text`` column. Both may contain
nulls or duplicates: every row is a document. Operators that pass the input row through wrap it in a
struct named ``document``, so the caller's columns cannot collide with their own.
"""
