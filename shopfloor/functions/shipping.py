"""Shipping Python code that runs inside tasks.

Functions handed to ``mapInPandas`` or ``applyInPandas`` are pickled on the driver and
loaded in Python workers. By default a module-level function is pickled by reference,
which needs this package installed on every executor. Modules whose functions run in
tasks register themselves here so their functions travel by value instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
