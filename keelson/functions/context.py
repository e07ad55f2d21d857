"""Change time and user stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_time(at: dt.datetime | None = None) -> Column:
    """The time of a change: the given literal, or the session's local timestamp.

    Passing the literal makes every output of one change carry the same time.
    """
    return F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()


def change_user(user: str | None = None) -> Column:
    """The user making a change: the given name, or the session's current user."""
    return F.lit(user) if user is not None else F.current_user()


def change_date(on: dt.date | None = None) -> Column:
    """The date of a change: the given literal, or today."""
    return F.lit(on).cast("date") if on is not None else F.current_date()
