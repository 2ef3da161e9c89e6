"""privlake: privacy-aware review analytics and data-lake jobs on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column``
builders (``operators``, ``functions``), readers (``sources``), composed jobs
(``plans``) and Structured Streaming jobs (``streaming``).  Everything runs as
ordinary Spark SQL plans; there are no Python UDFs in the hot paths.
"""

__version__ = "0.1.0"
