"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions from DataFrame to DataFrame, and a
``run_*(spark, tables_dir)`` job that applies the operator to a folder of parquet tables.
"""
