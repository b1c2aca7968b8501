"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface over DataFrames; `jobs` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
