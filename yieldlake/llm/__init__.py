"""Preparing text for training language models: filters, deduplication, scoring and packing.

Every operator takes DataFrames and column names and returns a DataFrame. The jobs of
``(spark, tables_dir)`` beside them apply an operator with production settings to a whole table.
"""
