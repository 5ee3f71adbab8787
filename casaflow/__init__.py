"""casaflow: housing-market analytics on Spark.

The library cleans two property-listing feeds into status histories,
aggregates them into monthly market metrics, checks market coverage,
scores a sellers-buyers market index and forecasts panels of series.
Every operator takes and returns Spark DataFrames (or Columns for scalar
rules), so a job is a chain of lazy transformations that Catalyst plans
as a whole.
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 8, 20)
"""As-of date used when a caller gives none; nothing in the library reads the clock."""

__all__ = ["DEFAULT_AS_OF"]
