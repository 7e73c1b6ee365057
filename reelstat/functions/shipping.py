"""Make the package's Python helpers available to Spark's Python workers.

Grouped-map operators (``applyInPandas``) call NumPy helpers defined in this
package. Registering the package with cloudpickle's pickle-by-value mode
ships those helpers inside each task's serialized function, so workers need
no separate installation of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    """Serialize this package's modules by value in every UDF that refers to them."""
    root = __name__.split(".")[0]
    cloudpickle.register_pickle_by_value(sys.modules[root])
