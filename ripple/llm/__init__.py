"""Operators that prepare text corpora for model training.

Each module holds one operator with its general interface and, at its end,
the job ``(spark, base)`` that applies it to the tables of a folder.
"""
