"""Operators that turn raw crawled text into training data for language models.

Each module is one operator with a general interface over DataFrames;
``queries`` applies them to a folder of stored tables.  Nothing outside this
subpackage imports it.
"""
