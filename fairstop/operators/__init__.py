"""Distributed operators that Spark lacks: skew-resistant joins and ranking, spatial joins, graphs, clustering.

They contain no transit-specific logic. The few functions that run inside Python tasks are pickled by value, so
executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
