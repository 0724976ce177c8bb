"""Make executor-side code of this package available to Python workers.

Functions handed to ``mapInArrow`` live in this package. When the package is not
installed on the executors, their modules are serialized by value with the task
instead of being imported there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
