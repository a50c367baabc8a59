"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a job function
``(spark, data_dir) -> DataFrame`` that applies it to a folder of tables.
"""
