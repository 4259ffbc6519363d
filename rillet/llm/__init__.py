"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames, and a thin ``(spark, data_dir)`` function
that applies it to a whole table with production parameters. Operators name the columns
they read as parameters and leave other columns alone.
"""
