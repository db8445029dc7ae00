"""Operators that preprocess a text corpus for language model training.

Operators take and return DataFrames. Documents require a ``text`` column, plus an integer ``doc_id`` for operators
that compare or position them. ``tallyloom.llm.queries`` applies each operator to a directory of tables.
"""
