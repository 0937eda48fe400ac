"""Operators for preparing language-model training data: sharding, tokenizing,
near-duplicate search, scoring, filtering, language identification, nearest
neighbours and source mixing.

Each operator takes DataFrames and has its own parameters; the ``query_*``
function beside it applies it to the tables of a data folder.  Nothing outside
this subpackage imports it.
"""
