"""Operators that prepare web-scale text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that names the
columns it reads. ``queries`` applies them to a folder of corpus tables. Nothing outside
this package imports it.
"""
