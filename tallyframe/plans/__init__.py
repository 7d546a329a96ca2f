"""Batch job definitions.

Each job takes a SparkSession and `tables`, the input directory, and returns a DataFrame. Jobs that write data also
take `output`, the output directory, which defaults to a new directory in the shared scratch space. Each module has
a `_sql` counterpart with equivalent plain SQL queries, which the tests use as a reference.
"""
