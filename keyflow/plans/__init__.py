"""Complete jobs over a folder of landed tables.

Every job takes (spark, tables_dir) and returns a DataFrame. Jobs that write
a sink do so below the session's checkpoint directory and return what they
wrote, read back. Reference SQL beside a job states its result for DuckDB
over the same tables registered as views under their names.
"""
