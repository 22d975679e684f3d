"""Operators that prepare text collections for language-model training.

Each module holds one operator with its general interface, and a job of the form
``job(spark, data_dir)`` that applies it to a whole input table.  Nothing else in the
library imports this package.
"""
