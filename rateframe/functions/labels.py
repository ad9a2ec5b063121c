"""Label expressions on the obesity rate: binary risk labels, named bands, level order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateframe.functions.numeric import present

# Obesity band edges in percent and the band names; bands are closed on the left.
BAND_EDGES = (30.0, 35.0)
BAND_NAMES = ("low", "medium", "high")

# Education levels in the order the analysis imposes (college graduate before some college).
EDUCATION_LEVELS = (
    "less than high school",
    "high school graduate",
    "college graduate",
    "some college or technical school",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(c: str | Column, threshold: float, inclusive: bool) -> Column:
    """1 when the value is above ``threshold`` (or at it, if ``inclusive``), else 0.

    NULL or NaN gives NULL.
    """
    x = _col(c)
    hit = x >= F.lit(threshold) if inclusive else x > F.lit(threshold)
    return F.when(present(x), hit.cast("int"))


def band_name(c: str | Column, edges: Sequence[float] = BAND_EDGES,
              names: Sequence[str] = BAND_NAMES) -> Column:
    """Name of the left-closed band holding the value; NULL or NaN gives NULL."""
    x = _col(c)
    out = F.when(x < F.lit(edges[0]), F.lit(names[0]))
    for edge, name in zip(edges[1:], names[1:-1]):
        out = out.when(x < F.lit(edge), F.lit(name))
    return F.when(present(x), out.otherwise(F.lit(names[-1])))


def band_code(c: str | Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """0-based position of the left-closed band holding the value."""
    x = _col(c)
    code = sum((F.when(x >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(present(x), code)


def level_rank(c: str | Column, levels: Sequence[str] = EDUCATION_LEVELS) -> Column:
    """1-based position of the value in ``levels``, matched exactly; NULL otherwise."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c))
    return F.when(pos > 0, pos.cast("int"))
