"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and returns DataFrames.
:mod:`cinemetrics.llm.queries` applies them to the stored tables. Nothing
outside this package imports it.
"""
