"""Weather bands used by the demand-versus-weather reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges are compared as exact decimals, never as binary floats.
EDGE_TYPE = "decimal(12,3)"


def temp_band(temp: Column, lo: int = 5, hi: int = 29, width: int = 5) -> Column:
    """Truncate toward zero, clamp to [lo, hi], then (t - lo) div width.

    With the defaults: 0 below 10, 1 for [10, 15), 2 for [15, 20), 3 for
    [20, 25), 4 from 25.  NULL stays NULL (``least``/``greatest`` would skip it).
    """
    t = temp.cast("int")
    clamped = F.greatest(F.least(t, F.lit(hi)), F.lit(lo))
    return F.when(temp.isNotNull(), ((clamped - lo) / F.lit(width)).cast("int"))


def rain_band(rain: Column, edges: Sequence[float] = (1, 5, 20, 100)) -> Column:
    """Right-closed bins: 0 for rain <= edges[0], 1 for <= edges[1], ..., len(edges) above.

    Comparisons are exact on the decimal value.  NULL stays NULL.
    """
    expr = None
    for i, edge in enumerate(edges):
        cond = rain <= F.lit(edge).cast(EDGE_TYPE)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.when(rain.isNotNull(), F.lit(len(edges)))
