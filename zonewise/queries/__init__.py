"""Named queries: each runs a pipeline over a folder of input tables.

Every query is a function ``(spark, root) -> DataFrame`` where ``root`` holds the
input tables as ``<root>/<table>.parquet``; landing tables are read with their
declared all-string schemas. Where a query's result can be stated in SQL, a
reference statement over the same tables sits beside it (``*_sql.py``) and the
test suite compares the two.
"""
