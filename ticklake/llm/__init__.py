"""Operators for building language-model training data out of large document tables.

Each module holds one operator with a general interface (a DataFrame and column
names in, a DataFrame out) and a small query function of ``(spark, tables_dir)``
that applies it to the stored tables.
"""
