"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that
return documents preserve all rows and existing columns, except that an output column overwrites any
column of the same name. ``queries`` applies each operator to the tables in a corpus directory.
"""
