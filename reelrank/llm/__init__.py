"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and a job of
``(spark, data_dir)`` that applies it to the platform's tables.
"""
