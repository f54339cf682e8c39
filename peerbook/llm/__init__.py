"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a query function
of ``(spark, data_dir)`` that applies it to a whole corpus table.  Nothing else
in the library imports this subpackage.
"""
