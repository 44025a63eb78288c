"""Half-to-even rounding on binary doubles.

``rint(x * 10**d) / 10**d`` reproduces the rounding of NumPy and pandas on
doubles; Spark's ``round`` (half up) and ``bround`` (decimal half even) do
not. ``+ 0.0`` turns a negative zero into zero so that hashes agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
