"""Operators that transform raw pages and documents into training data for language models.

Operators take DataFrames. Documents require a ``text`` column and an integer ``doc_id``, which may be null or
duplicated. Other columns are never read, so they cannot cause name collisions. ``broadloom.llm.jobs`` applies each
operator to the tables in a data directory.
"""
