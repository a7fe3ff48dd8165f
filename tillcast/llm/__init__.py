"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix and tokenize.

Every operator takes DataFrames and column names. Row-level operators return their input with
additional columns, overwriting any input columns of the same name. Nothing else in the library imports
this package.
"""
