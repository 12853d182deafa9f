"""Named jobs, each a function that takes a SparkSession and the directory of input tables.

Jobs that write data also take an `output` directory, which defaults to a new one in the cluster's
shared storage. Where a query can be expressed in SQL, the sibling `_sql` module provides an
independent DuckDB reference implementation that the tests compare against.
"""
