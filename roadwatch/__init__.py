"""Road-camera violation analytics on Spark.

Frames arrive on a topic, a detector scores them, a violation rule flags
them and every n-th flagged frame is kept as evidence.  The package turns
each of those steps, and the dataset and training-run bookkeeping around
the detector, into DataFrame transformations that run the same way in
batch and in Structured Streaming.

Layout:

* ``functions``  Column expressions (frame header parsing, wire marker,
  base64, box geometry, UTC calendar helpers).
* ``sources``    Readers and writers for topics, tables and files.
* ``operators``  DataFrame -> DataFrame transformations.
* ``plans``      Jobs ``(spark, root) -> DataFrame`` over a folder of tables.
* ``streaming``  Structured Streaming jobs with checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

try:
    # Ship this package's functions and classes inside pickled UDFs, so Python
    # workers need no installed copy of it.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
