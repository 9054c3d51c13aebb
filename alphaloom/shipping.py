"""Make the package's Pandas functions runnable on executors that lack the package.

Functions handed to ``applyInPandas`` and friends are pickled; by default a
module-level function is pickled as a reference to its module, which the
executor must be able to import.  Registering the few modules that define
such functions for pickling by value ships their code with the task, so
the jobs also run where the package is only on the driver's path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
