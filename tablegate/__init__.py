"""Data readiness and data quality on Spark.

Checks that data has arrived, has stopped changing, and has the expected metrics. Checks are defined
in a table of watches and evaluated against tables or streams. Results are returned as DataFrames.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
