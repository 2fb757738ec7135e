"""App-store review analytics on Apache Spark.

The package is layered; each layer depends only on those listed before it.

``functions``   column expressions: text, sentiment, themes, ratings, dates
``sources``     I/O for files, tables, databases and scratch storage
``operators``   DataFrame-to-DataFrame transforms
``models``      sentiment scorers and models trained on the reviews
``plans``       batch ETL jobs
``streaming``   streaming equivalents that process files as they arrive
``queries``     named queries over a directory of review tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
