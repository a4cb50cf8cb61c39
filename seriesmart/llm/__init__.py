"""Operators that prepare text corpora for language-model training, on Spark DataFrames.

Each module holds one operator with its own interface; `queries` applies them to whole
tables and returns one digest row per document, piece or search result.
"""
