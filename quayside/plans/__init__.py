"""Batch jobs.

Each job is called as ``job(spark, data_dir, **options)``, where ``data_dir`` contains the input tables,
and returns a DataFrame. ``lake_dir`` is where it writes tables and reads the persisted Silver table. If
omitted, the job starts from the input tables and writes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module that defines the expected results in DuckDB SQL for the tests.
"""
