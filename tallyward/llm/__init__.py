"""Operators that turn raw pages and documents into training data for language models.

All operators treat null text as an empty string and return an empty result for empty input.
Operators that add columns overwrite input columns of the same name and preserve the rest.
Operators that return a new table read only the specified columns.
"""
