"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` has the ready-to-run
jobs, each ``(spark, data_root) -> DataFrame``.
"""
