"""Operators that turn crawled text into training data for language models.

One module per operator.  Operators take DataFrames and column names and keep every column of
their input; the job functions beside them, ``(spark, folder_of_tables) -> DataFrame``, apply an
operator to a whole table and return a compact result.
"""
