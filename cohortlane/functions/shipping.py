"""Shipping Python task code to executors.

Functions run by ``applyInPandas`` are pickled on the driver.  Modules passed
to ``ship_by_value`` are pickled with their code, so executors run them
without the library being installed there.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
