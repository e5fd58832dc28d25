"""End-to-end pipelines over a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Pipelines that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
