"""Circulation jobs for a lending library, on Apache Spark.

* ``schemas`` and ``policy`` define the table schemas and the lending rules.
* ``functions`` contains column expressions; ``operators`` contains reusable DataFrame transformations.
* ``sources`` reads exports and manages published table versions.
* ``plans`` and ``streaming`` contain the jobs. Each is a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
