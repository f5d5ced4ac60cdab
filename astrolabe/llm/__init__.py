"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its parameters, and a thin
job of the form ``(spark, tables_dir)`` that applies it to the tables of a folder.
"""
