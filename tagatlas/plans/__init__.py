"""Whole jobs: each chains the operators from input tables to a result and written output.

Functions named ``*_from_tables(spark, tables_dir)`` run a job over a folder of
Parquet tables (``photo_lines``, ``photo_meta``, ``country_boxes``,
``text_lines``, ``tag_count_batches``, ``documents``) with default options and
return the job's result as a DataFrame. Module constants ending in ``_SQL``
state the same results in plain SQL over those tables, for cross-checking.
"""
