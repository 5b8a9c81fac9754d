"""Batch jobs, built from the operators and models.

Every job takes ``(spark, data_dir)`` plus keyword options and returns its main result. Jobs that
write tables put them under ``output_dir``, or in a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules are reference implementations in plain DuckDB SQL, not optimized for scale.
The tests use them to compute each job's expected results. For model jobs, ``<JOB>_DAYS`` defines
the training rows and the rows to score; for approximate jobs, the SQL computes the exact values.
"""
