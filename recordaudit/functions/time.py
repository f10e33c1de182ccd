"""Times as table values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(time: dt.datetime) -> Column:
    """A time without zone exactly as written, whatever the zones of the session and of this process."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
