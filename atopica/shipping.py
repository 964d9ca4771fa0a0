"""Ship Python code that runs inside Spark tasks without installing the package on workers.

Modules that define pandas UDFs or ``mapInPandas``/``applyInPandas`` functions call
``ship_by_value(__name__)``; cloudpickle then serialises their functions by value instead of
by import path, so executors need only pyspark, numpy and pandas.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
