"""Ships the NumPy kernels to executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions with each task, so executors need not import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
