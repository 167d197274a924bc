"""Batch jobs, organized by domain.

Each module defines its DataFrame transformations first, followed by the jobs: functions that take
``(spark, data_dir)``, read the input tables and return the result. Jobs that write data accept an
optional ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
