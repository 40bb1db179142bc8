"""Operators for preparing language-model training data: one module per operator.

Each module offers a general operator (DataFrame in, DataFrame out) and a
``*_report`` function of (spark, tables_dir) that applies it with production
parameters to a folder of Parquet tables.
"""
