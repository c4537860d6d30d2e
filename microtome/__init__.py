"""Patch analytics for whole-slide images on Apache Spark.

Extracts patches around labelled points, computes their features, trains a classifier, and uses it
to generate a tumour probability heatmap for any region of a slide.

- ``functions``: column expressions and executor-side array helpers
- ``sources``: readers and writers for tables, coordinate lists and slide files
- ``operators``: reusable DataFrame transformations
- ``streaming``: Structured Streaming versions of the same processing
- ``plans``: end-to-end jobs that take a SparkSession and an input table directory
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
