"""Zone-free time literals.

Event times are ``timestamp_ntz``: wall-clock values with no zone. A Python
``datetime`` given to ``lit`` becomes a zoned timestamp, so casting it to
``timestamp_ntz`` would shift it by the session offset; going through text
keeps the wall clock exactly, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value: dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock value."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
