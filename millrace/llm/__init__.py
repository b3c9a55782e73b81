"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface and one job
``name(spark, source_dir)`` that applies it to a whole input table.
"""
