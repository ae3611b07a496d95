"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each runs an operator or a whole job over the sources in ``data_dir``; any other parameters have
defaults. Jobs write to a new warehouse in the cluster's checkpoint directory and return the
stored result.

Where a query can be expressed in SQL, the adjacent ``*_SQL`` constant holds the DuckDB
equivalent, over views named after the sources. The tests compare the two results.
"""
