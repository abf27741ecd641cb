"""Make this package's Python callables usable in Python workers.

Grouped pandas functions and stateful processors run in Python worker
processes (on executors, and for stateful processors also a planning
worker next to the driver), which unpickle them. Functions and classes of
an importable module are pickled by reference, so a worker without
``linewise`` installed could not load them. Two measures, once per
application:

* the modules holding the folds and processors are pickled by value, so
  their code travels with the task;
* the package is zipped and added with ``addPyFile`` for executors, so
  caller-supplied step functions that import ``linewise`` still load.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        return  # Spark Connect: the package must be installed where the server runs Python
    if sc.applicationId in _shipped:
        return
    from pyspark import cloudpickle

    from linewise.operators import state as batch_state
    from linewise.streaming import state as stream_state

    for module in (batch_state, stream_state):
        cloudpickle.register_pickle_by_value(module)
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    staging = tempfile.mkdtemp(prefix="linewise-package-")
    archive = shutil.make_archive(
        os.path.join(staging, "linewise"), "zip", root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
