"""Making the package's Python code available to executor-side Python workers.

A deployment normally installs the package on every node (or passes it with ``--py-files``).
When the executors cannot import it, the code that runs there (data source readers, stateful
stream functions) is shipped with each task instead, by pickling this package by value.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_PACKAGE = "filingflow"
_registered = False


def ship_package() -> None:
    """Pickle the package's functions and classes by value so workers need not import it."""
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules[_PACKAGE])
        _registered = True
