"""Ingestion, enrichment and snapshot jobs on Apache Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``sources``    stored tables, files, databases and HTTP services
``streaming``  Structured Streaming jobs and the tables they maintain
``plans``      batch jobs and reports, one package per domain
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
