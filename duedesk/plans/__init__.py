"""Batch jobs.

Each module contains DataFrame transformations, which hold the logic, and job entry points taking
``(spark, data_dir)``, which read the inputs and apply them. A ``.sql`` file next to a module holds the
DuckDB reference query for the job of the same name; the tests compare the job's output against it.
"""
