"""Preparation of text corpora for training language models.

Each module holds one operation on DataFrames with its own general interface,
and a job ``(spark, tables_dir) -> DataFrame`` that applies it to a folder of
tables. Nothing outside this subpackage imports it.
"""
