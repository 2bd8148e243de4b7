"""Preparing text for language-model training: filtering, deduplication, scoring, archiving and mixing.

Every operator takes a DataFrame and column names and returns a DataFrame;
the functions taking ``(spark, data_dir)`` apply one operator to a stored table.
"""
