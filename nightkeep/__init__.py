"""Nightly table maintenance for a social app, built on Apache Spark.

``operators`` and ``models`` contain DataFrame transformations, and ``sources`` handles I/O.
``plans`` and ``streaming`` compose them into jobs that take a Spark session and a data directory.
"""

__version__ = "0.1.0"
