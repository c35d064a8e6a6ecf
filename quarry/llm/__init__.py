"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a thin query of
the form ``fn(spark, root)`` that applies it to a whole table.
"""
