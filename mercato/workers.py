"""Shipping this package's task functions to Python workers.

Functions run by ``mapInPandas`` are pickled on the driver. Registering the
package for pickling by value sends their code with each task, so executors do
not need the package installed; only numpy, pandas and pyarrow must be there.
"""

from __future__ import annotations

from pyspark import cloudpickle

import mercato

_registered = False


def ship_with_tasks() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(mercato)
        _registered = True
