"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(col: str, exact: bool = True, cast: str | None = "int") -> Column:
    """The lower median of a column: for 1, 2, 3, 4 it is 2.

    ``exact`` uses ``percentile_disc``, whose buffer is a value-count map per
    group and which merges partial aggregates across the shuffle;
    ``exact=False`` uses ``percentile_approx`` with bounded memory for
    panels whose groups hold very many distinct values. NULLs are skipped and
    an all-NULL group gives NULL. ``col`` is a column name or SQL expression.
    """
    if exact:
        out = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")
    else:
        out = F.percentile_approx(F.expr(col), 0.5, 10000)
    return out.cast(cast) if cast else out
