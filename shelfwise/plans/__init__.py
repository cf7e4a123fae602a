"""Jobs that read named tables from a folder and compose the operators.

Every job function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the input tables as ``<name>.parquet``. Where a job's result can be
stated in SQL, the SQL sits beside it as a module constant written for DuckDB
over the same tables (registered as views under their names).
"""
