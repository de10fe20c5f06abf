"""quay: Spark jobs that turn a multi-tenant data-lake landing zone into governed tables.

The package classifies landed objects by their keys, decodes object-created
notifications, resolves tenant settings, converts workbooks and XML, keeps a
catalog of datasets and partitions, folds access-control files into grants and
applies them to queries and published streams, replicates JSON-lines datasets
incrementally, and reports on the health of the landing zone.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (Arrow batch readers
# of workbooks, XML and CSV bodies) are pickled by value, so executors need
# only pyspark and pyarrow, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
