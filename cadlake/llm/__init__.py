"""Operators that prepare a document corpus for training language models.

Each module holds one operator as plain functions over DataFrames with an id
and a text column, plus one function of ``(spark, root)`` that runs it over
the tables below ``root``. Nothing outside this subpackage imports it.
"""
