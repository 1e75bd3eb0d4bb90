"""Operators that prepare large text and embedding collections for model training.

Each module holds one operator: a general function over DataFrames and a thin job taking
``(spark, tables_dir)`` that applies it to a whole table. Nothing outside this sub-package
imports it.
"""
