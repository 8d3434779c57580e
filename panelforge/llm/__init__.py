"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies them
to a folder of tables with production settings.
"""
