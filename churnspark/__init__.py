"""churnspark: churn-model lifecycle analytics on Spark.

Cleaning, profiling, feature preparation, model training and tuning, a model
registry kept as an append-only event table, batch and stream scoring, and
drift / accuracy monitoring -- all expressed as DataFrame, MLlib and
Structured Streaming operations so that the work scales with the cluster.
"""

__version__ = "0.1.0"


def _ship_by_value():
    """Serialize this package's functions by value in Python tasks.

    Python workers then need no installed copy of the package; a cluster
    may still ship it with ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
