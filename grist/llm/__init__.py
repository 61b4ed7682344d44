"""Operators for preparing training data of language models.

Each module holds one operator with its query or queries of
``(spark, data_dir)``. Nothing outside this package imports it.
"""
