"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each of them to
its stored table. Nothing else in the library imports this package.
"""
