"""streamscore: sentiment tracking over streams of short posts, on Spark.

The package decodes JSON post and score logs, scores posts with a pluggable
language-model backend, averages scores over event-time windows and keeps the
raw, scored and aggregated data as tables for Spark SQL.  Every operator is a
``DataFrame -> DataFrame`` function that works on batch and streaming input
alike; only :mod:`streamscore.sources` and :mod:`streamscore.streaming` know
which one they have.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers with the tasks that use
# them, so executors need pyspark but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
