"""Operators that prepare web text as training data for language models.

Each module holds one operator: a general function over any DataFrame, and a job
``(spark, root) -> DataFrame`` that applies it to a whole table below ``root``.
Nothing else in the library depends on this subpackage.
"""
