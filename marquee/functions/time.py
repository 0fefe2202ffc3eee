"""Calendar days of load times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(time: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), time.cast("timestamp_ntz")))
