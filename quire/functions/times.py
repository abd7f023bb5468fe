"""Times without a zone, as Spark columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(time: dt.datetime | None) -> Column:
    """``time`` as a ``timestamp_ntz`` literal.

    A Python datetime given to ``lit`` is read in the zone of the process; its
    text is not, so the literal holds the same clock time wherever a job runs.
    """
    return F.lit(None if time is None else time.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
